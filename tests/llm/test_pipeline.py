import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import arrow_table
from wakemap.llm.scratch import materialize_result
from wakemap.llm.segmentation import decode, load_vocabulary
from wakemap.llm.tables import DOCUMENT_COLUMNS, DOCUMENTS_SCHEMA

# Two synthetic languages.
LANGUAGES = {"aa": "ka lo mi su pe".split(), "bb": "bré öl ter ung ich".split()}
RNG = random.Random(10)
PASSAGE = random_text(RNG, 60, LANGUAGES["aa"])
CLEAN = {
    n: (random_text(RNG, 5000 if n == 3 else 100, LANGUAGES[lang]), lang)
    for n, lang in enumerate([*LANGUAGES] * 30)
}
ROWS = [
    *(
        (n, text, lang, "big" if n < 50 else None, len(text))
        for n, (text, lang) in CLEAN.items()
    ),
    (0, *CLEAN[0], "big", len(CLEAN[0][0])),
    (None, random_text(RNG, 100, LANGUAGES["aa"]), "aa", "big", None),
    *(
        (100 + n, text, None, None, None)
        for n, text in enumerate([None, "", "1234 !!", "ΩΩΩ ΩΩ"])
    ),
    (200, CLEAN[0][0], "aa", "big", None),
    (201, replace_random_words(RNG, CLEAN[1][0], 1), "bb", "big", None),
    *(
        (
            300 + n,
            f"{PASSAGE} {n}{random_text(RNG, 150, LANGUAGES['aa'])}",
            None,
            "big",
            None,
        )
        for n in range(3)
    ),
    (400, PASSAGE, "aa", "big", None),
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs = documents(spark, ROWS, DOCUMENTS_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize_result(stage(spark, docs, "unused"))
        docs = with_conflicting_columns(stage_outputs[name])
    return stage_outputs


def test_each_stage_applies_its_transform_and_preserves_clean_documents(outputs):
    *document_dfs, tokens_df = outputs.values()
    assert all(df.columns == DOCUMENT_COLUMNS for df in document_dfs)
    language_filtered, deduplicated, trimmed, sampled = (
        df.collect() for df in document_dfs
    )
    assert {row.doc_id for row in language_filtered} == {
        *CLEAN,
        None,
        200,
        201,
        300,
        301,
        302,
        400,
    }
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN, 300, 301, 302, 400]
    assert {
        row.doc_id: (row.text, row.lang) for row in trimmed if row.doc_id in CLEAN
    } == CLEAN
    passage_status = {
        row.doc_id: (PASSAGE in row.text, row.lang)
        for row in trimmed
        if row.doc_id not in CLEAN
    }
    assert passage_status == {300: (True, "aa"), 301: (False, "aa"), 302: (False, "aa")}
    assert all(row.n_chars == len(row.text) for row in trimmed) and set(sampled) < set(
        trimmed
    )
    assert sum(row.source is None for row in sampled) > 10
    decoded = tokens_df.select("doc_id", decode("ids", load_vocabulary())).collect()
    assert sorted(decoded) == sorted([row[:2] for row in sampled] * 3)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, random_text
from wakemap.execution import create_local_df
from wakemap.llm.segmentation import (
    DEFAULT_MODEL,
    decode,
    load_vocabulary,
    sample_segmentations,
)

ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def all_segmentations(processor, vocabulary, text: str) -> dict[tuple, float]:
    def enumerate_paths(suffix: str):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:size]):
                yield from (
                    (piece_id, *tail) for tail in enumerate_paths(suffix[size:])
                )

    paths = enumerate_paths(f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(ALPHA * vocabulary.log_prob[list(path)].sum()) for path in paths
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def group_by_key(rows) -> dict:
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        grouped[row.doc_id].append(row)
    return grouped


@pytest.mark.parametrize("text", ["a", "into it", "so  far"])
def test_returns_all_segmentations_when_sample_size_exceeds_path_count(
    spark, library, vocabulary, text
):
    expected = all_segmentations(library, vocabulary, text)
    rows = sample_segmentations(
        documents(spark, [(1, text)]), vocabulary, len(expected) + 2, ALPHA
    ).collect()
    assert len(rows) == len(expected) and all(row.log_inclusion == 0 for row in rows)
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )


def test_distribution_matches_sampling_without_replacement(spark, library, vocabulary):
    probs = all_segmentations(library, vocabulary, "an in")
    num_trials = 12_000
    docs = documents(spark, [(key, "an in") for key in range(num_trials)])
    rows = sample_segmentations(docs, vocabulary, 3, ALPHA).collect()
    counts = Counter((row.rank, tuple(row.ids)) for row in rows)
    estimated_probs = Counter()
    for row in rows:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )
    assert all(
        len({tuple(row.ids) for row in samples}) == 3
        for samples in group_by_key(rows).values()
    )
    for path, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_path, first_prob in probs.items()
            if first_path != path
        )
        assert counts[1, path] / num_trials == pytest.approx(prob, abs=0.015)
        assert counts[2, path] / num_trials == pytest.approx(second_prob, abs=0.015)
        assert estimated_probs[path] == pytest.approx(prob, abs=0.015)


def test_edge_case_texts_round_trip_and_sampling_is_deterministic_per_key(
    spark, library, vocabulary
):
    # Synthetic texts with special tokens and unusual characters.
    edge_cases = [
        None,
        "",
        " ",
        "  two\t\n spaces  ",
        "<s></s><unk><0x41>",
        "\0🦑ꙮ",
        "a▁b",
        "a" * 3000,
        "語" * 5000,
    ]
    texts = {
        None: "no key",
        **dict(enumerate([*edge_cases, random_text(random.Random(0), 80_000)])),
    }
    docs = documents(spark, texts.items())
    rows = (
        sample_segmentations(docs, vocabulary)
        .withColumn("decoded", decode("ids", vocabulary))
        .collect()
    )
    assert all(
        row.round_trip and row.decoded == (texts[row.doc_id] or "") for row in rows
    )
    assert all(library.decode(row.ids) == row.decoded for row in rows)
    # A single space plus the prepended space can be encoded as either one piece or two.
    assert [len(group_by_key(rows)[key]) for key in (0, 1, 2, 3)] == [1, 1, 2, 3]
    assert all(
        len({tuple(row.ids) for row in samples}) == len(samples)
        for samples in group_by_key(rows).values()
    )

    duplicated_rows = sample_segmentations(
        docs.union(docs).repartition(5), vocabulary
    ).collect()
    assert Counter(str(row[:6]) for row in duplicated_rows) == {
        str(row[:6]): 2 for row in rows
    }


def test_decode_matches_sentencepiece_and_skips_control_and_invalid_ids(
    spark, library, vocabulary
):
    ids = library.encode("Fog  ahead, ñ 🦑")
    rows = [
        (ids,),
        ([1, None, -5, 10**6, *ids, 2],),
        (None,),
        ([],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded = (
        create_local_df(spark, rows, "ids array<int>")
        .select(decode("ids", vocabulary))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        "Fog  ahead, ñ 🦑",
        "Fog  ahead, ñ 🦑",
        "",
        "",
        "�",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_corpus_or_null_text_yields_no_tokens(spark, vocabulary, rows):
    assert [
        row.ids
        for row in sample_segmentations(documents(spark, rows), vocabulary).collect()
    ] == [[]] * len(rows)

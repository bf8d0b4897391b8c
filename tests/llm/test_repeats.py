import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_edge_case_rows,
)
from tests.llm.relays import enforce_relay_fan_in
from wakemap.llm import suffix_array
from wakemap.llm.arrays import dense_ranks, parent_indices, concat_ranges
from wakemap.llm.blocks import (
    BlockConfig,
    build_document_blocks,
    map_blocks,
    text_arrays,
    blocks_to_df,
)
from wakemap.llm.documents import remove_spans
from wakemap.llm.repeats import repeated_spans
from wakemap.llm.scratch import Scratch


def covered_bytes(texts: dict[int, str | None], min_length: int) -> dict[int, set[int]]:
    seen, covered = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                covered.setdefault(doc_id, set()).update(
                    range(start, start + min_length)
                )
            seen.add(data[start : start + min_length])
    return covered


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    passage = random_text(rng, 40)
    article = random_text(rng, 300)
    long_text = random_text(rng, 40_000)
    ascii_only = random_text(rng, 60, ["ka", "lo", "mit"])
    corpus = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 700,
        "ab" * 300,
        "\0" * 250,
        "語" * 90,
        long_text,
        long_text[-9000:-500],
    ]
    corpus += [
        ascii_only,
        f"<{ascii_only[:99]}>",
        f"[{ascii_only[120:220]}]",
        ascii_only[230:290],
        ascii_only[290:350],
    ]
    corpus += [
        f"{random_text(rng, rng.randint(0, 30))} {passage} {random_text(rng, rng.randint(0, 30))}"
        for _ in range(60)
    ]
    corpus += [
        replace_random_words(rng, article, rng.randint(0, 25)) for _ in range(40)
    ]
    corpus += [
        "".join(rng.choices(["ab" * 20, "ba" * 17, "abc" * 11], k=20))
        for _ in range(20)
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(corpus)), corpus))


@pytest.fixture(scope="module")
def spans(spark, texts):
    return repeated_spans(
        documents(spark, with_edge_case_rows(texts)), blocking=BlockConfig(60_000)
    )


def test_spans_are_maximal_and_match_brute_force(texts, spans):
    spans_by_doc = {row.doc_id: row.spans for row in spans.collect()}
    byte_offsets = {
        doc_id: {offset for span in doc_spans for offset in range(*span)}
        for doc_id, doc_spans in spans_by_doc.items()
    }
    assert byte_offsets == covered_bytes(texts, 100)
    assert all(
        left.end < right.start
        for doc_spans in spans_by_doc.values()
        for left, right in zip(doc_spans, doc_spans[1:])
    )


def test_remove_spans_drops_only_fully_covered_characters_and_preserves_other_columns(
    spark, texts, spans
):
    docs = documents(spark, with_edge_case_rows(texts))
    covered = covered_bytes(texts, 100)
    result = remove_spans(docs, spans)
    rows = result.collect()
    assert result.columns == docs.columns and sorted(
        row.doc_id for row in rows
    ) == sorted(texts)
    for row in rows:
        offset, expected_chars = 0, []
        for character in texts[row.doc_id] or "":
            byte_range = range(offset, offset := offset + len(character.encode()))
            expected_chars += (
                []
                if covered.get(row.doc_id, set()).issuperset(byte_range)
                else [character]
            )
        assert row.text == (
            None if texts[row.doc_id] is None else "".join(expected_chars)
        )
        assert row.spans == row.row == "extra"


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, random_text(random.Random(0), 100))]]
)
def test_corpus_without_duplicates_has_no_spans(spark, rows):
    assert repeated_spans(documents(spark, rows)).collect() == []


@pytest.mark.parametrize("depth", [14, 100])
def test_suffix_array_finds_all_first_occurrences(spark, depth):
    rng = random.Random(depth)
    fragments = [
        "".join(rng.choices("ab\0", k=rng.randint(1, depth // 2))) for _ in range(3)
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=25)) for doc_id in range(30)}

    def select_all_suffixes(_, block):
        counts = np.maximum(np.diff(block["offsets"]) - depth + 1, 0)
        suffix_starts = concat_ranges(block["offsets"][:-1], counts)
        doc_id = block["doc_id"][parent_indices(block["offsets"])[suffix_starts]]
        return {
            "data": block["data"],
            "wanted": suffix_starts,
            "doc_id": doc_id,
            "start": concat_ranges(0, counts),
        }

    def get_positions(_, block, first_occurrences):
        return (
            block["doc_id"][first_occurrences["index"]],
            block["start"][first_occurrences["index"]],
        )

    with Scratch() as scratch:
        blocks = build_document_blocks(
            documents(spark, texts.items()), text_arrays, BlockConfig(depth * 100)
        )
        suffixes = map_blocks(select_all_suffixes, blocks).stored(scratch)
        first_occurrences = suffix_array.first_occurrences(suffixes, depth, scratch)
        actual = sorted(
            map(
                tuple,
                blocks_to_df(
                    get_positions,
                    "doc_id long, start long",
                    suffixes,
                    first_occurrences,
                ).collect(),
            )
        )
    expected = {}
    for doc_id, text in texts.items():
        for start in range(len(text) - depth + 1):
            expected.setdefault(text[start : start + depth], (doc_id, start))
    assert suffixes.count > 1 and actual == sorted(expected.values())


@pytest.mark.parametrize("seed", range(5))
def test_merge_ranks_all_suffixes_from_sampled_ranks(seed):
    text = bytes(random.Random(seed).choices(b"ab", k=200)) + bytes(7)
    level = {"symbols": np.frombuffer(text, np.uint8), "wanted": np.arange(200)}
    true_ranks = np.argsort(sorted(range(len(text)), key=lambda start: text[start:]))
    sampled = np.concatenate([true_ranks[1::3], true_ranks[2::3]])
    keys = suffix_array._suffix_keys(
        sampled[suffix_array._build_next_level(sampled, level)["wanted"]], level
    )
    assert (suffix_array._merge(*keys.values()) == dense_ranks(true_ranks[:200])).all()


def test_finds_duplicates_via_relays_when_shard_count_exceeds_fan_out(
    spark, monkeypatch
):
    rng = random.Random(11)
    common = random_text(rng, 30)
    texts = {
        doc_id: f"{random_text(rng, 200)} {common * (doc_id % 20 == 0)} {random_text(rng, 20)}"
        for doc_id in range(200)
    }
    blocking = BlockConfig(
        sum(len(text.encode()) for text in texts.values()) // 40, fan_out=9
    )
    enforce_relay_fan_in(monkeypatch, 7)
    rows = repeated_spans(documents(spark, texts.items()), blocking=blocking).collect()
    actual = {
        doc_id: {offset for span in spans for offset in range(*span)}
        for doc_id, spans in rows
    }
    assert len(actual) == 9 and actual == {
        doc_id: offsets
        for doc_id, offsets in covered_bytes(texts, 100).items()
        if offsets
    }

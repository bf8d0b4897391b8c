import random
import time

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    shingle_list,
    with_edge_case_rows,
    words,
)
from wakemap.llm import other_sources
from wakemap.llm.alignment import near_passages
from wakemap.llm.blocks import BlockConfig
from wakemap.llm.compact_windows import compact_windows, window_centres
from wakemap.llm.passages import near_duplicate_spans


@pytest.mark.parametrize("distinct", [3, 50, 10**6])
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(distinct):
    rng = random.Random(distinct)
    hashes, expected = [0], []

    def traverse(start: int, end: int) -> None:
        if end - start >= 7:
            centre = min(range(start, end), key=hashes.__getitem__)
            traverse(start, centre)
            expected.append((start, centre, end))
            traverse(centre + 1, end)

    for size in (0, 6, 7, 300, 8, 90):
        hashes += [rng.randint(1, distinct) for _ in range(size)]
        traverse(len(hashes) - size, len(hashes))
        hashes.append(0)
    assert list(zip(*compact_windows(np.array(hashes, np.uint32), 7))) == expected


def test_compact_windows_avoids_per_token_iteration_on_repeated_tokens():
    def measure_cpu_time(token_hashes: list[int]) -> float:
        hashes = np.array([0, *token_hashes, 0], np.uint32)
        start_time = time.process_time()
        compact_windows(hashes, 7)
        return time.process_time() - start_time

    # The smaller hash at the end forces a backward search across all preceding tokens.
    assert min(measure_cpu_time([5] * 200_000 + [1]) for _ in range(3)) < 5 * max(
        measure_cpu_time([5] * 200_001) for _ in range(3)
    )


@pytest.mark.parametrize("size", [0, 3, 7, 500])
def test_window_centres_match_compact_windows(size):
    hashes = np.array(
        [0, *np.random.default_rng(size).integers(0, 30, size), 0], np.uint32
    )
    assert (
        window_centres(hashes, 7).tolist() == compact_windows(hashes, 7).centre.tolist()
    )


@pytest.mark.parametrize("share_edited", [0, 0.1, 0.15, 0.2, 1])
def test_verification_covers_all_short_near_duplicate_passages(share_edited):
    rng = np.random.default_rng(0)
    source = np.arange(3000) // 500 << 32 | np.arange(3000)
    unchanged = rng.random(3000) >= share_edited
    starts, ends, similarities = near_passages(
        np.where(unchanged, source, source + 10_000), source, 46, 0.8
    )
    covered = {pos for start, end in zip(starts, ends) for pos in range(start, end + 1)}
    for start, end, similarity in zip(starts, ends, similarities):
        overlap = unchanged[start : end + 1].sum()
        assert (
            end - start >= 45
            and similarity == overlap / (2 * (end - start + 1) - overlap) >= 0.8
        )
    for start in (start for start in range(3000) if start % 500 <= 454):
        if (
            unchanged[start]
            and unchanged[start + 45]
            and unchanged[start : start + 46].sum() >= 41
        ):
            assert covered.issuperset(
                start + np.flatnonzero(unchanged[start : start + 46])
            )


def test_exact_match_ignores_distant_repeated_source_tokens():
    source = np.array([520, 500, *range(1000, 1400), *range(500, 550)])
    assert [
        column.tolist()
        for column in near_passages(np.arange(500, 550), source, 46, 0.8)
    ] == [[0], [49], [1.0]]


@pytest.fixture(scope="module")
def corpus():
    """Return the texts and the passages copied from earlier documents, both keyed by document ID."""
    rng, texts, duplicates = random.Random(3), {}, {}

    def add_document(passage: str, is_duplicate: bool) -> None:
        doc_id = len(texts) * 7 - 100
        texts[doc_id] = (
            f"{random_text(rng, rng.randint(0, 200))} <{doc_id} {passage} {doc_id}> {random_text(rng, 30)}"
        )
        if is_duplicate:
            duplicates[doc_id] = passage

    common = random_text(rng, 70)
    too_short = random_text(rng, 49)
    composite = words(rng, 54)
    long_text = random_text(rng, 30_000)
    for start in range(0, 54, 6):
        add_document(" ".join(composite[start : start + 12]), False)
    for passage, num_copies in [
        (common, 60),
        (" ".join(composite), 2),
        *((random_text(rng, 50), 2) for _ in range(15)),
    ]:
        for copy_index in range(num_copies):
            add_document(passage, copy_index > 0)
    for passage in [too_short] * 5 + [" ".join([random_text(rng, 60)] * 3), long_text]:
        add_document(passage, False)
    add_document(
        " ".join(long_text.split()[20_000:20_400])
        .replace(" ", "\n")
        .replace("ka", "KA"),
        True,
    )
    for _ in range(15):
        head = random_text(rng, 40)
        middle = random_text(rng, 200)
        tail = random_text(rng, 40)
        add_document(f"{head} {middle} {tail}", False)
        add_document(f"{head} {replace_random_words(rng, middle, 4)} {tail}", True)
        add_document(replace_random_words(rng, middle, 50), False)
    return {**texts, 5000: None, 5001: "", 5002: "short", 5003: "short"}, duplicates


@pytest.fixture(scope="module")
def spans(spark, corpus):
    spans_df = near_duplicate_spans(
        documents(spark, with_edge_case_rows(corpus[0])), blocking=BlockConfig(50_000)
    )
    return {row.doc_id: row.spans for row in spans_df.collect()}


def test_finds_only_later_copies_of_long_passages(corpus, spans):
    texts, duplicates = corpus
    actual = {
        doc_id: [texts[doc_id].encode()[span.start : span.end] for span in doc_spans]
        for doc_id, doc_spans in spans.items()
    }
    assert actual == {
        doc_id: [passage.encode()] for doc_id, passage in duplicates.items()
    }


def test_span_similarity_equals_jaccard_with_earlier_source_passage(corpus, spans):
    texts, _ = corpus
    for doc_id, (span,) in spans.items():
        span_shingles = set(shingle_list(texts[doc_id].encode()[span.start : span.end]))
        source_shingles = shingle_list(texts[span.source_id])
        positions = [
            pos
            for pos, shingle in enumerate(source_shingles)
            if shingle in span_shingles
        ]
        passage = set(source_shingles[positions[0] : positions[-1] + 1])
        assert (
            span.source_id < doc_id
            and span.similarity
            == len(span_shingles & passage) / len(span_shingles | passage)
            >= 0.8
        )


def test_spans_are_independent_of_block_size(spark, corpus, spans):
    spans_df = near_duplicate_spans(documents(spark, corpus[0].items()))
    assert {row.doc_id: row.spans for row in spans_df.collect()} == spans


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "too short")], [(1, random_text(random.Random(0), 100))]],
)
def test_corpus_without_duplicates_has_no_spans(spark, rows):
    assert near_duplicate_spans(documents(spark, rows)).collect() == []


def collect_passages(
    spark, texts: list[str], blocking: BlockConfig = BlockConfig(5_000)
) -> dict[int, list[tuple[str, int]]]:
    """Return the text and source ID of each near-duplicate span, grouped by document ID."""
    rows = near_duplicate_spans(
        documents(spark, list(enumerate(texts))), blocking=blocking
    ).collect()
    return {
        doc_id: [
            (texts[doc_id].encode()[span.start : span.end].decode(), span.source_id)
            for span in doc_spans
        ]
        for doc_id, doc_spans in rows
    }


def wrap_in_unique_words(passages: list[list[str]]) -> list[str]:
    """Build one text per passage, delimited by start and end words unique to that text."""
    return [
        " ".join([f"<{doc_id}", *passage, f"{doc_id}>"])
        for doc_id, passage in enumerate(passages)
    ]


def test_finds_duplicates_despite_earlier_match_below_min_length(spark):
    # The passages and their truncated prefixes are synthetic.
    rng, passages, expected = random.Random(5), [], {}
    for base_id in range(0, 80, 4):
        passage = words(rng, 51)
        passages += [passage[:49], passage, passage, passage]
        expected |= dict.fromkeys(
            (base_id + 2, base_id + 3), [(" ".join(passage), base_id + 1)]
        )
    assert collect_passages(spark, wrap_in_unique_words(passages)) == expected


def test_finds_edited_copy_when_all_fragments_have_earlier_sources(spark):
    # The passages and their edits are synthetic.
    rng, passages, expected = random.Random(6), [], {}
    for _ in range(10):
        composite = words(rng, 54)
        fragments = [
            [*words(rng, 60), *composite[start : start + 12], *words(rng, 60)]
            for start in range(0, 54, 6)
        ]
        # Duplicate the fragment texts too; otherwise they would share too little to become candidate sources.
        for original, copy in [
            *zip(fragments, fragments),
            (composite, [*composite[:27], "changed", *composite[28:]]),
        ]:
            passages += [original, copy]
            expected[len(passages) - 1] = [(" ".join(copy), len(passages) - 2)]
    assert collect_passages(spark, wrap_in_unique_words(passages)) == expected


def test_finds_source_when_each_shingle_occurs_in_many_earlier_documents(spark):
    # The passages and their truncated copies are synthetic.
    rng, passages, expected = random.Random(7), [], {}
    for _ in range(6):
        passage = words(rng, 51)
        passages += [passage[:49], passage[2:]] * 40 + [passage, passage]
        expected[len(passages) - 1] = [(" ".join(passage), len(passages) - 2)]
    assert (
        collect_passages(spark, wrap_in_unique_words(passages), BlockConfig(50_000))
        == expected
    )


def test_covers_exact_duplicates_in_overlapping_excerpts_regardless_of_block_size(
    spark,
):
    rng = random.Random(8)
    source_words = [f"w{pos}" for pos in range(400)]
    excerpts = [
        source_words[(start := rng.randrange(340)) : start + rng.randint(45, 60)]
        for _ in range(200)
    ]
    actual, seen = collect_passages(spark, wrap_in_unique_words(excerpts)), set()
    for doc_id, excerpt in enumerate(excerpts):
        passages = {
            tuple(excerpt[start : start + 50]) for start in range(len(excerpt) - 49)
        }
        covered = {
            word for passage, _ in actual.get(doc_id, []) for word in passage.split()
        }
        assert covered == {word for passage in passages & seen for word in passage}
        seen |= passages
    assert (
        collect_passages(spark, wrap_in_unique_words(excerpts), BlockConfig()) == actual
    )


@pytest.fixture
def visitors(spark, monkeypatch):
    """Return accumulators counting tokens sent to source blocks and blocks receiving over 10,000 in one batch."""
    token_count = spark.sparkContext.accumulator(0)
    overloaded_count = spark.sparkContext.accumulator(0)
    original_receive = other_sources._receive

    def receive_spy(near, all_candidates, address, requests, block):
        token_count.add(len(requests["sender"]))
        overloaded_count.add(len(requests["sender"]) > 10_000)
        return original_receive(near, all_candidates, address, requests, block)

    monkeypatch.setattr(other_sources, "_receive", receive_spy)
    return token_count, overloaded_count


def test_new_combinations_of_repeated_words_send_no_tokens_to_source_blocks(
    spark, visitors
):
    # The single-word runs are synthetic.
    runs = [[f"w{word_id}"] * 55 for word_id in range(12)]
    actual = collect_passages(
        spark,
        wrap_in_unique_words(
            [*runs, *(left + right for left in runs for right in runs if left != right)]
        ),
    )
    assert sorted(actual) == list(range(12, 144)) and visitors[0].value == 0


def test_earliest_source_of_common_passage_does_not_cause_skew(spark, visitors):
    # The passage and its fragmented copies are synthetic.
    passage = [f"w{pos}" for pos in range(120)]
    fragmented = [
        [*passage[:split], "|", *passage[split - 4 : 80], "|", *passage[76:]]
        for split in (40, 41)
    ]
    edits = [
        [*passage[:20], f"a{n}", *passage[21:44], f"b{n}", *passage[45:68], f"c{n}"]
        for n in range(300)
    ]
    texts = wrap_in_unique_words(
        [*fragmented, *(edit + passage[69:] for edit in edits)]
    )
    actual = collect_passages(spark, texts, BlockConfig(10_000))
    assert visitors[0].value > 20_000 and visitors[1].value == 0
    assert set(actual) >= set(range(3, 302)) and actual == collect_passages(
        spark, texts, BlockConfig()
    )

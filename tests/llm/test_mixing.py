import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents
from wakemap.llm.mixing import MixTarget, find_exponent, mix_sources

SCHEMA = "doc_id long, source string, text string"
TOKENS = np.array([9000.0, 800.0, 100.0])
SOURCES = np.array([1.0, 1.0, 2.0])


def expected_weights(exponent: float) -> np.ndarray:
    unnormalized = np.repeat(TOKENS, SOURCES.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


def test_bisection_reaches_target_entropy_unless_capped_by_max_epochs():
    weights = expected_weights(
        find_exponent(TOKENS, SOURCES, MixTarget(entropy=1.5, max_epochs=100))
    )
    assert -weights @ np.log2(weights) == pytest.approx(1.5)
    capped_weights = expected_weights(
        find_exponent(TOKENS, SOURCES, MixTarget(entropy=1.5, max_epochs=3))
    )
    assert capped_weights[-1] * 10_000 / 100 == pytest.approx(3)


def test_infeasible_targets_clamp_exponent_or_raise():
    assert find_exponent(TOKENS, SOURCES, MixTarget(entropy=0.1)) == 1
    assert find_exponent(
        TOKENS, SOURCES, MixTarget(entropy=5, max_epochs=100)
    ) == pytest.approx(0)
    with pytest.raises(ValueError):
        find_exponent(TOKENS, SOURCES, MixTarget(budget=50_000))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    base_rows = [
        (doc_id, source, "w " * rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (2000, "books", None),
        (2001, "books", ""),
        (2002, "mute", " "),
        (None, "web", "a"),
        (None, "web", "b"),
    ]
    return [
        *base_rows,
        *edge_cases,
        *base_rows[:30],
        (2003, "tome", "w\n" * 3000),
        (2004, "twin", "w\t" * 3000),
    ]


@pytest.fixture(scope="module")
def drawn(spark, rows):
    return mix_sources(documents(spark, rows, SCHEMA)).collect()


def size(text: str | None) -> int:
    return len((text or "").split())


def test_each_source_meets_its_quota_within_one_document(rows, drawn):
    input_tokens = Counter()
    sampled_tokens = Counter()
    for _, source, text in rows:
        input_tokens[source] += size(text)
    for row in drawn:
        sampled_tokens[row.source] += size(row.text)
    weights, (exponent,) = {row.source: row.weight for row in drawn}, {
        row.exponent for row in drawn
    }
    assert (
        0 < exponent < 1
        and sum(weights.values()) == pytest.approx(1)
        and "mute" not in weights
    )
    for source, weight in weights.items():
        assert weight / weights["web"] == pytest.approx(
            (input_tokens[source] / input_tokens["web"]) ** exponent
        )
        assert (
            0
            <= round(weight * input_tokens.total()) - sampled_tokens[source]
            < (3000 if source in ("tome", "twin") else 80)
        )


def test_upsamples_evenly_in_whole_blocks_reshuffled_each_epoch(rows, drawn):
    book_rows = [row for row in drawn if row.source == "books"]
    book_counts = Counter(row.doc_id for row in book_rows)
    assert (
        len(book_counts) == 82
        and max(book_counts.values()) - min(book_counts.values()) == 1
    )
    first_epoch_order = {
        row.doc_id: row.block_order for row in book_rows if row.epoch == 0
    }
    partial_blocks = {
        block
        for block in first_epoch_order.values()
        if len({book_counts[d] for d in book_counts if first_epoch_order[d] == block})
        > 1
    }
    assert len(partial_blocks) <= 1 < len(set(first_epoch_order.values()))
    assert all(
        row.block_order != first_epoch_order[row.doc_id]
        for row in book_rows
        if row.epoch
    )
    web_counts = Counter(row.doc_id for row in drawn if row.source == "web")
    assert {web_counts[doc_id] for doc_id in [None, *range(30)]} == {0, 2}


def test_sampling_preserves_extra_columns_and_is_independent_of_partitioning(
    spark, rows, drawn
):
    resampled = mix_sources(
        documents(spark, rows[::-1], SCHEMA).repartition(7)
    ).collect()
    assert Counter(resampled) == Counter(drawn) and {
        (row.row, row.plan, row.tokens) for row in drawn
    } == {("extra",) * 3}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows, SCHEMA)).collect() == []

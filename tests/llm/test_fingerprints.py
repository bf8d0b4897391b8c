import random
from collections import Counter

import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import documents, random_text
from wakemap.llm.fingerprints import (
    CELLS,
    compare_versions,
    fingerprint,
    subtract_fingerprints,
)

SCHEMA = "old string, new string"


def expected_digests(text: str | None) -> set[int]:
    line_counts = Counter(
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    )
    unsigned = (
        xxh3_64_intdigest(line, occurrence)
        for line, count in line_counts.items()
        for occurrence in range(count)
    )
    return {(digest + 2**63) % 2**64 - 2**63 for digest in unsigned}


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(6)
    lines = [random_text(rng, 8) for _ in range(20_000)]
    pairs = [
        (None, None),
        (None, ""),
        (" \n\n", "a"),
        ("a\nb", "b\r\n\n a"),
        ("a\n" * 500, "a\n" * 498),
        ("a", None),
    ]
    pairs += [("\n".join(lines), "\n".join([*lines[3:], "new"]))]
    pairs += [("\n".join(lines[:3000]), "\n".join(lines[2000:6000]))]
    pairs += [
        tuple("\n".join(rng.choices(lines[:50], k=rng.randint(0, 60))) for _ in "ab")
        for _ in range(300)
    ]
    versions_df = documents(spark, pairs + pairs[:6], SCHEMA)
    fingerprints_df = versions_df.select(
        "old",
        "new",
        fingerprint("old").alias("before"),
        fingerprint("new").alias("after"),
    )
    diff_columns = {
        "full": compare_versions("old", "new"),
        "stored": subtract_fingerprints("before", "after"),
    }
    return fingerprints_df.withColumns(diff_columns).collect()


def test_compare_versions_returns_exact_paragraph_diff(compared):
    for row in compared:
        old = expected_digests(row.old)
        new = expected_digests(row.new)
        assert (row.full.removed, row.full.added, row.full.complete) == (
            sorted(old - new),
            sorted(new - old),
            True,
        )
        assert row.full.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.before == row.after) == (old == new)


def test_table_size_scales_with_diff_size_not_text_length(compared):
    assert len({len(row.before) for row in compared}) == 1
    assert compared[6].full.cells == CELLS and 5000 < compared[7].full.cells < 15_000


def test_stored_fingerprint_diff_matches_full_diff_or_is_flagged_incomplete(compared):
    assert {row.stored.complete for row in compared} == {True, False}
    for row in compared:
        if row.full.cells == CELLS:
            assert row.stored == row.full
        else:
            assert not row.stored.complete and row.stored.likeness is None
            assert set(row.stored.removed) <= set(row.full.removed) and set(
                row.stored.added
            ) <= set(row.full.added)


def test_stored_fingerprint_paragraph_count_does_not_overflow(spark):
    versions_df = documents(spark, [("a\n" * 65_540, "a\n" * 65_539)], SCHEMA)
    (diff,) = versions_df.select(
        subtract_fingerprints(fingerprint("old", 3), fingerprint("new", 3), 3)
    ).first()
    assert diff.likeness == 65_539 / 65_540


def test_handles_empty_input_and_rejects_size_not_divisible_by_three(spark):
    assert (
        documents(spark, [], SCHEMA)
        .select(fingerprint("old"), compare_versions("old", "new"))
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        fingerprint("old", 10)

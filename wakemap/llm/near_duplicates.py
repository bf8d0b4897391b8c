"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two documents are connected by an edge if their signatures share a band and their exact probability Jaccard
similarity meets the threshold. Classes are the connected components, found without enumerating a bucket's pairs:

1. Deduplicate exact copies, keeping the lowest ID. Filter out documents that share no band or have too many
   unique signature slots to match anything. This prunes buckets caused by shared boilerplate.
2. Compare each document with its pivot (the lowest ID across its buckets) and with others that share that pivot.
   This merges a large group of near duplicates into one class in linear time.
3. In buckets that still contain multiple classes, compare the documents outside the largest class with the whole
   bucket. This covers every pair that could still merge two classes, so no connection is missed.

Comparisons run in tiles of bounded size, and each tile returns only a spanning forest of its edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    nvl,
    octet_length,
    sha2,
    unhex,
)

from wakemap.llm.arrays import dense_ranks, lengths_to_offsets, concat_ranges
from wakemap.llm.batches import to_list_array, tune_allocator, make_text_udf
from wakemap.llm.components import connected_components
from wakemap.llm.documents import deduplicate_by_key
from wakemap.llm.probminhash import (
    band_keys,
    probability_jaccard,
    shingle_bags,
    signatures,
    similarity_bound,
)
from wakemap.llm.scratch import (
    Scratch,
    materialize_result,
    broadcast_if_small,
    prepare_for_skew_join,
)
from wakemap.llm.texts import Texts

# A pair at the threshold is underestimated by this many standard deviations with probability about 1 in 100,000.
_MAX_STD_DEVIATIONS = 4.5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings. With the defaults, banding misses about 1 in 17,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature slots for a pair to qualify for exact verification."""
        return (
            self.slots * self.threshold
            - _MAX_STD_DEVIATIONS
            * (self.slots * self.threshold * (1 - self.threshold)) ** 0.5
        )


def near_duplicate_classes(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    tile_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the lowest ID in its class) and ``kept`` (whether they are equal).

    Shingles are word n-grams weighted by count, with words split on ASCII whitespace and A-Z lowercased. A text
    with too few words becomes a single shingle, so null, empty and blank texts form one class. Rows with a null ID
    are dropped, and duplicate IDs resolve to the greatest text. Other columns are ignored. Empty input produces
    empty output.
    """
    docs = deduplicate_by_key(
        docs.selectExpr("CAST(doc_id AS long) AS doc_id", "nvl(text, '') AS text")
    )
    with Scratch() as scratch:
        digest = unhex(sha2("text", 256)).alias("digest")
        sketches = scratch.store(
            docs.select(
                "doc_id",
                digest,
                _minhash_signature(config, banded=True).alias("buckets"),
            )
        )
        originals = sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
        with_originals = scratch.store(
            sketches.join(prepare_for_skew_join(originals, "digest"), "digest").drop(
                "digest"
            )
        )
        scratch.release(sketches)

        members = with_originals.filter("doc_id = original").select(
            "doc_id", explode("buckets").alias("bucket")
        )
        shared_buckets = (
            members.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        members = scratch.store(
            members.join(broadcast_if_small(scratch.store(shared_buckets)), "bucket")
        )
        texts = scratch.store(
            docs.join(broadcast_if_small(members.select("doc_id").distinct()), "doc_id")
        )
        members = scratch.store(
            members.join(_prefilter_candidates(texts, config), "doc_id")
        )

        bucket_min_ids = prepare_for_skew_join(
            members.groupBy("bucket").agg(F.min("doc_id").alias("first")), "bucket"
        )
        assignments = (
            members.join(bucket_min_ids, "bucket")
            .groupBy("doc_id", "bytes")
            .agg(F.min("first").alias("party"))
        )
        assignments = scratch.store(assignments)
        pivots = assignments.selectExpr("party", "party AS doc_id").distinct()
        edges = _compare_in_tiles(
            pivots,
            assignments,
            texts.withColumn("class_id", col("doc_id")),
            config,
            tile_bytes,
        )
        roots = connected_components(edges, scratch)

        minority_members = scratch.store(
            _group_minority_members(
                _with_class_id(members, "doc_id", roots), tile_bytes
            )
        )
        candidates = (
            members.join(
                minority_members.select("bucket", "party").distinct(), "bucket"
            )
            .drop("bucket")
            .distinct()
        )
        pivots = minority_members.select("party", "doc_id").distinct()
        edges = _compare_in_tiles(
            pivots,
            scratch.store(candidates),
            _with_class_id(texts, "doc_id", roots),
            config,
            tile_bytes,
        )
        roots = connected_components(edges.union(roots), scratch)

        classes = _with_class_id(with_originals, "original", roots)
        return materialize_result(
            classes.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the lowest ID in each class from :func:`near_duplicate_classes`, preserving all columns."""
    duplicate_ids = (
        near_duplicate_classes(docs, config).filter("NOT kept").select("doc_id")
    )
    return deduplicate_by_key(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _minhash_signature(config: NearDuplicateConfig, banded: bool) -> Column:
    def compute(column: pa.Array) -> pa.Array:
        hashes = signatures(
            shingle_bags(Texts.of(column), config.shingle_words), config.slots
        )
        hashes = (
            band_keys(hashes, config.bands)
            if banded
            else band_keys(hashes, config.slots)
        )
        return to_list_array(
            np.arange(len(hashes) + 1) * hashes.shape[1], hashes.view(np.int64).ravel()
        )

    return make_text_udf(compute, "array<long>")("text")


def _prefilter_candidates(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return the ID and in-tile size (``bytes``) of each document that shares enough slots with all others combined."""
    slots = texts.select(
        "doc_id", explode(_minhash_signature(config, banded=False)).alias("slot")
    )
    unique_slots = (
        slots.groupBy("slot")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("texts"))
        .filter("texts = 1")
    )
    unmatchable = (
        unique_slots.groupBy("doc_id")
        .count()
        .filter(col("count") > config.slots - config.least_agreement)
    )
    doc_sizes = texts.select(
        "doc_id", (octet_length("text") + 8 * config.slots).alias("bytes")
    )
    return doc_sizes.join(unmatchable, "doc_id", "left_anti")


def _with_class_id(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots.toDF(key, "root"), key, "left")
        .withColumn("class_id", nvl("root", key))
        .drop("root")
    )


def _count_tiles(df: DataFrame, key: str, tile_bytes: int) -> DataFrame:
    return prepare_for_skew_join(
        df.groupBy(key).agg(ceil(F.sum("bytes") / tile_bytes).alias("tiles")), key
    )


def _group_minority_members(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign members outside their bucket's largest class to tile-sized comparison groups, keyed by ``party``."""
    class_sizes = members.groupBy("bucket", "class_id").count()
    largest_classes = class_sizes.groupBy("bucket").agg(
        expr("max(struct(count, -class_id, class_id)).class_id AS leader")
    )
    minority_members = members.join(
        prepare_for_skew_join(largest_classes, "bucket"), "bucket"
    ).filter("class_id != leader")
    tile_counts = _count_tiles(
        minority_members.select("leader", "doc_id", "bytes").distinct(),
        "leader",
        tile_bytes,
    )
    group_expr = "xxhash64(leader, pmod(xxhash64(doc_id), tiles)) AS party"
    return minority_members.join(tile_counts, "leader").selectExpr(
        "bucket", "doc_id", group_expr
    )


def _compare_in_tiles(
    pivots: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    tile_bytes: int,
) -> DataFrame:
    """Hash-partition each group's candidates into tiles, replicate its pivots to every tile and return the edges found."""
    tile_counts = _count_tiles(candidates, "party", tile_bytes)
    partitioned = candidates.join(tile_counts, "party").selectExpr(
        "party", "pmod(xxhash64(doc_id), tiles) AS tile", "doc_id"
    )
    replicated = pivots.join(tile_counts, "party").selectExpr(
        "party", "explode(sequence(0L, tiles - 1)) AS tile", "doc_id"
    )
    tiles = (
        partitioned.union(replicated)
        .distinct()
        .join(texts, "doc_id")
        .groupBy("party", "tile")
    )
    return tiles.applyInArrow(
        lambda tile: _spanning_links(tile, config), "node long, root long"
    )


def _spanning_links(tile: pa.Table, config: NearDuplicateConfig) -> pa.Table:
    """Return the edges that merge classes within a tile, skipping pairs already in the same class."""
    tune_allocator()
    bags = shingle_bags(Texts.of(tile["text"]), config.shingle_words)
    initial_classes = tile["class_id"].to_numpy()
    slots = signatures(bags, config.slots)
    classes = initial_classes.copy()
    threshold = config.threshold - _ROUNDING_TOLERANCE
    bands = band_keys(slots, config.bands)
    shingle_ids = dense_ranks(bags.hashes)
    sizes = np.diff(bags.offsets)
    shared_weights = np.add.reduceat(
        bags.weights * (np.bincount(shingle_ids)[shingle_ids] > 1), bags.offsets[:-1]
    )
    doc_weights = np.zeros(len(shingle_ids))
    for doc_idx in range(1, len(tile)):
        candidates = np.flatnonzero(classes[:doc_idx] != classes[doc_idx])
        candidates = candidates[
            similarity_bound(shared_weights[candidates], shared_weights[doc_idx])
            >= threshold
        ]
        candidates = candidates[(bands[candidates] == bands[doc_idx]).any(axis=1)]
        agreement = (slots[candidates] == slots[doc_idx]).sum(axis=1)
        candidates = candidates[np.argsort(-agreement)][
            : (agreement >= config.least_agreement).sum()
        ]
        doc_slice = slice(bags.offsets[doc_idx], bags.offsets[doc_idx + 1])
        doc_weights[shingle_ids[doc_slice]] = bags.weights[doc_slice]
        # The best candidate usually merges a whole class and prunes its other members, so verify in growing batches.
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 4
            entries = concat_ranges(bags.offsets[batch], sizes[batch])
            offsets = lengths_to_offsets(sizes[batch])
            x = doc_weights[shingle_ids[entries]]
            y = bags.weights[entries] * (x > 0)
            may_match = (
                similarity_bound(
                    np.add.reduceat(x, offsets[:-1]), np.add.reduceat(y, offsets[:-1])
                )
                >= threshold
            )
            for i in np.flatnonzero(may_match):
                overlap = offsets[i] + np.flatnonzero(y[offsets[i] : offsets[i + 1]])
                pair = classes[[doc_idx, batch[i]]]
                if (
                    pair[0] != pair[1]
                    and probability_jaccard(x[overlap], y[overlap]) >= threshold
                ):
                    classes[classes == pair.max()] = pair.min()
            candidates = candidates[classes[candidates] != classes[doc_idx]]
        doc_weights[shingle_ids[doc_slice]] = 0
    return pa.table(
        {
            "node": initial_classes[initial_classes != classes],
            "root": classes[initial_classes != classes],
        }
    )

"""Near-duplicate vector detection using one-bit quantization and confidence bounds (RaBitQ; Gao and Long 2024).

Each unit vector is randomly rotated and encoded as its sign bits, with the code's inner product with the vector
itself as a correction factor. The code's inner product with another vector, divided by the factor, is an unbiased
estimate of the true inner product, and the factor also gives its standard error. Only pairs whose upper confidence
bound reaches the threshold are verified exactly, and only their full embeddings are shuffled.

Candidate pairs come from the buckets of several random-hyperplane LSH tables. Larger inputs use more hyperplanes to
keep buckets small, and enough tables to maintain recall for pairs at the threshold.

Hyperplanes cannot split a large cluster of near duplicates. However, vectors within half the threshold angle of a
pivot are all within the threshold angle of each other, so the links in such a clique are counted without pairwise
comparison. Clique members are still compared with every other vector in their buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wakemap.execution import sql, union
from wakemap.llm.arrays import label_components
from wakemap.llm.batches import to_list_array, tune_allocator
from wakemap.llm.components import connected_components
from wakemap.llm.documents import deduplicate_by_key
from wakemap.llm.scratch import (
    Scratch,
    materialize_result,
    broadcast_if_small,
    prepare_for_skew_join,
)
from wakemap.llm.texts import Texts

_CODES_SCHEMA = (
    "code binary, factor float, query binary, step float, buckets array<long>"
)
_TILE_ASSIGNMENT_SCHEMA = "table_no int, bucket long, low long, high long, tile long, vec_id long, clique long"
_BUCKET_KEYS = ["table_no", "bucket"]
_EXPLODE_BUCKETS = "posexplode(buckets) AS (table_no, bucket)"
_TILE_PAIR_KEYS = (*_BUCKET_KEYS, "low", "high")
_IS_VALID_EMBEDDING = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
# 128-bit join key that maps exact duplicates to their representative without shuffling the embeddings.
_DIGEST = "struct(xxhash64(0, embedding) AS high, xxhash64(1, embedding) AS low)"
_CHUNK_ROWS = 256
# A pivot is unlikely to share this many buckets with a vector by chance.
_CONFIDENT_PIVOT_VOTES = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorMatchConfig:
    """Similarity threshold and recall settings for near-duplicate matching.

    A pair exactly at ``threshold`` shares a bucket with probability ``recall``, and its similarity is underestimated
    by more than ``deviations`` standard errors with the normal tail probability. More similar pairs have higher recall.
    Buckets hold ``bucket_rows`` vectors on average, and larger ones are compared in tiles of ``tile_rows``.
    Codes are shuffled for ``tables_per_pass`` tables at a time, which bounds disk usage without affecting results.
    """

    threshold: float = 0.9
    recall: float = 0.999
    deviations: float = 4.0
    bucket_rows: int = 512
    tile_rows: int = 2048
    seed: int = 0
    tables_per_pass: int = 6


@dataclass(frozen=True)
class _LshTables:
    count: int
    planes: int
    seed: int

    def buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Integer-valued planes and queries make this deterministic across machines."""
        normals = np.random.default_rng([self.seed, 1]).normal(
            size=(self.count * self.planes, queries.shape[1])
        )
        hash_bits = (queries @ np.rint(normals * 64).T > 0).reshape(
            len(queries), self.count, self.planes
        )
        return hash_bits @ (1 << np.arange(self.planes))


def encode(
    vectors: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rotated unit vectors (padded to a multiple of 64 dimensions), packed sign bits and correction factors."""
    dimensions = vectors.shape[1]
    num_bits = -(-dimensions // 64) * 64
    basis, upper_triangular = np.linalg.qr(
        np.random.default_rng([seed, 0]).normal(size=(num_bits, dimensions))
    )
    rotated = _unit(vectors) @ (basis * np.sign(np.diag(upper_triangular))).T
    return (
        rotated,
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
    )


def estimate_cosine(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate the cosine similarity between every encoded vector and every rotated unit vector."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return (signs / (factors[:, None] * math.sqrt(signs.shape[1]))) @ rotated.T


def standard_error(factors: np.ndarray, num_bits: int, cosine: float) -> np.ndarray:
    """Return the standard error of :func:`estimate_cosine` at the given true cosine. It shrinks as the cosine grows."""
    return (
        np.sqrt(np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (num_bits - 1))
        / factors
    )


def near_duplicate_vectors(
    vectors: DataFrame, match: VectorMatchConfig = VectorMatchConfig()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` marks the vector with that id.
    Two vectors are linked if the double-precision cosine similarity of their ``embedding`` reaches the threshold.
    Exact duplicates are linked without comparison. Vectors that are null, empty or all zero, or contain a null or
    non-finite value, are never linked, nor are vectors of different dimensions. Rows with a null id are dropped, and
    duplicate ids keep the greatest embedding. Other columns are ignored, and empty input produces empty output.
    """
    vectors = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    with Scratch() as scratch:
        valid_df = vectors.filter(_IS_VALID_EMBEDDING)
        distinct = valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        distinct = scratch.store(distinct)
        tables = _build_lsh_tables(distinct.count(), match)
        encoded_df = scratch.store(_with_codes(distinct, tables))
        scratch.release(distinct)

        oversized_buckets = scratch.store(_find_oversized_buckets(encoded_df, match))
        cliques = scratch.store(
            _find_cliques(encoded_df, oversized_buckets, match, scratch)
        )
        assignments = _screen(
            _assign_tile_pairs(encoded_df, oversized_buckets, cliques, match, scratch),
            tables,
            match,
            scratch,
        )
        tile_pairs = assignments.join(encoded_df.drop("buckets"), "vec_id").groupBy(
            *_TILE_PAIR_KEYS
        )
        verified_df = tile_pairs.applyInArrow(
            lambda tile: _verify_tile(tile, tables, match),
            "vec_id long, root long, links long",
        )
        verified_df = scratch.store(verified_df).unionByName(
            cliques.withColumnRenamed("clique", "root")
        )

        roots = connected_components(
            verified_df.select("vec_id", "root"), scratch
        ).toDF("vec_id", "root")
        link_counts = verified_df.groupBy("vec_id").agg(F.sum("links").alias("links"))
        lookup_df = encoded_df.selectExpr("vec_id", "copies", f"{_DIGEST} AS digest")
        lookup_df = lookup_df.join(link_counts, "vec_id", "left").join(
            roots, "vec_id", "left"
        )
        lookup_df = lookup_df.selectExpr(
            "digest", "nvl(links, 0) + copies - 1 AS links", "nvl(root, vec_id) AS root"
        )
        result = vectors.selectExpr(
            "vec_id", f"if({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL) AS digest"
        )
        result = result.join(lookup_df, "digest", "left")
        result = result.selectExpr(
            "vec_id", "nvl(links, 0) AS n_links", "nvl(root, vec_id) AS component_id"
        )
        return materialize_result(
            result.withColumn("kept", expr("vec_id = component_id"))
        )


def _find_oversized_buckets(
    encoded_df: DataFrame, match: VectorMatchConfig
) -> DataFrame:
    """Return buckets whose ``rows`` exceed the tile size, with the id that has the minimum hash as ``pivot_id``."""
    buckets = encoded_df.selectExpr("vec_id", _EXPLODE_BUCKETS).groupBy(*_BUCKET_KEYS)
    bucket_sizes = buckets.agg(
        *sql("count(*) AS rows", "min_by(vec_id, xxhash64(vec_id)) AS pivot_id")
    )
    return bucket_sizes.filter(col("rows") > match.tile_rows)


def _find_cliques(
    encoded_df: DataFrame,
    oversized_buckets: DataFrame,
    match: VectorMatchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return each clique member with its ``clique`` (the minimum member id) and its number of ``links`` within it.

    Each vector is compared with just one of its buckets' pivots, so its full embedding is shuffled only once.
    """
    min_pivot_cosine = math.cos(math.acos(match.threshold) / 2) + _ROUNDING_TOLERANCE

    def filter_near_pivot(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in _split_by_dimension(batches):
            cosines = np.einsum(
                "ij,ij->i",
                _unit(_to_matrix(rows["embedding"])),
                _unit(_to_matrix(rows["centre"])),
            )
            yield rows.select(["pivot_id", "vec_id", "copies"]).filter(
                cosines >= min_pivot_cosine
            )

    candidate_pivots = encoded_df.selectExpr("vec_id", _EXPLODE_BUCKETS).join(
        broadcast_if_small(oversized_buckets), _BUCKET_KEYS
    )
    best_pivot_expr = f"min_by(pivot_id, struct(-least(count, {_CONFIDENT_PIVOT_VOTES}), xxhash64(pivot_id))) AS pivot_id"
    pivot_assignments = (
        candidate_pivots.groupBy("vec_id", "pivot_id")
        .count()
        .groupBy("vec_id")
        .agg(expr(best_pivot_expr))
    )
    pivots = encoded_df.selectExpr("vec_id AS pivot_id", "embedding AS centre").join(
        oversized_buckets, "pivot_id", "left_semi"
    )
    pivots = broadcast_if_small(scratch.store(pivots), "1 + size(centre) div 8")
    candidate_members = (
        encoded_df.select("vec_id", "copies", "embedding")
        .join(pivot_assignments, "vec_id")
        .join(pivots, "pivot_id")
    )
    members = scratch.store(
        candidate_members.mapInArrow(
            filter_near_pivot, "pivot_id long, vec_id long, copies long"
        )
    )
    clique_sizes = members.groupBy("pivot_id").agg(
        *sql("min(vec_id) AS clique", "sum(copies) AS rows")
    )
    members = members.join(prepare_for_skew_join(clique_sizes, "pivot_id"), "pivot_id")
    return members.selectExpr("vec_id", "clique", "rows - copies AS links")


def _assign_tile_pairs(
    encoded_df: DataFrame,
    oversized_buckets: DataFrame,
    cliques: DataFrame,
    match: VectorMatchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Assign each code to a ``tile`` and replicate it once per tile it is compared with in the same bucket.

    An oversized bucket's largest clique gets dedicated ``tight`` tiles, which are compared only with the
    ``loose`` tiles holding the remaining vectors.
    """
    assignments = encoded_df.drop("embedding", "copies").join(
        broadcast_if_small(cliques.drop("links")), "vec_id", "left"
    )
    assignments = assignments.selectExpr("* EXCEPT (buckets)", _EXPLODE_BUCKETS)
    clique_sizes = (
        assignments.filter("clique IS NOT NULL")
        .groupBy(*_BUCKET_KEYS, "clique")
        .count()
    )
    largest_cliques = clique_sizes.groupBy(*_BUCKET_KEYS).agg(
        expr("max(struct(count, clique)) AS largest")
    )
    layouts = oversized_buckets.join(largest_cliques, _BUCKET_KEYS, "left").selectExpr(
        *_BUCKET_KEYS,
        "largest.clique AS leader",
        f"ceil((rows - nvl(largest.count, 0)) / {match.tile_rows}) AS loose",
        f"ceil(largest.count / {match.tile_rows}) AS tight",
    )
    assignments = assignments.join(
        broadcast_if_small(scratch.store(layouts)), _BUCKET_KEYS, "left"
    ).fillna({"loose": 1, "tight": 0})
    assignments = assignments.selectExpr(
        "* EXCEPT (clique, leader, loose, tight)",
        "nvl(clique, vec_id) AS clique",
        "if(clique = leader, loose + pmod(xxhash64(vec_id), tight), pmod(xxhash64(vec_id), loose)) AS tile",
        "if(clique = leader, loose, loose + tight) AS partners",
    )
    assignments = assignments.filter("partners > 0").withColumn(
        "other", expr("explode(sequence(0L, partners - 1))")
    )
    return assignments.selectExpr(
        "* EXCEPT (partners, other)",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )


def _screen(
    seats: DataFrame, tables: _LshTables, match: VectorMatchConfig, scratch: Scratch
) -> DataFrame:
    """Filter the tile assignments in ``seats`` to those that need exact verification, across all LSH tables.

    Each pass releases its shuffle data before the next one starts.
    """
    num_passes = math.ceil(tables.count / match.tables_per_pass)
    candidate_dfs = []
    for pass_index in range(num_passes):
        tile_pairs = seats.filter(col("table_no") % num_passes == pass_index).groupBy(
            *_TILE_PAIR_KEYS
        )
        candidate_dfs.append(
            scratch.store(
                tile_pairs.applyInArrow(
                    lambda tile: _assignments_to_verify(tile, tables, match),
                    _TILE_ASSIGNMENT_SCHEMA,
                )
            )
        )
    return union(*candidate_dfs)


def _build_lsh_tables(num_rows: int, match: VectorMatchConfig) -> _LshTables:
    num_planes = max(4, math.ceil(math.log2(max(num_rows, 1) / match.bucket_rows)))
    miss_probability = 1 - (1 - math.acos(match.threshold) / math.pi) ** num_planes
    return _LshTables(
        math.ceil(math.log(1 - match.recall) / math.log(max(miss_probability, 1e-9))),
        num_planes,
        match.seed,
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays or binary values (read as bytes) to a 2D array."""
    values = (
        Texts.of(column).data
        if pa.types.is_binary(column.type)
        else pc.list_flatten(column).to_numpy()
    )
    return values.reshape(len(column), -1)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return Texts(
        matrix.view(np.uint8).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by ``embedding`` length, yielding ``(dimension, rows)`` pairs."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique().to_pylist():
            yield dimension, batch.filter(pc.equal(dimensions, dimension))


def _with_codes(distinct: DataFrame, tables: _LshTables) -> DataFrame:
    def add_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, rows in _split_by_dimension(batches):
            rotated, codes, factors = encode(_to_matrix(rows["embedding"]), tables.seed)
            scales = np.abs(rotated).max(axis=1) / 127
            queries = np.rint(rotated / scales[:, None]).astype(np.int8)
            buckets = tables.buckets(queries) | dimension << tables.planes
            new_columns = {
                "code": _to_binary_array(codes),
                "factor": factors.astype(np.float32),
                "query": _to_binary_array(queries),
                "step": scales.astype(np.float32),
                "buckets": to_list_array(
                    np.arange(len(rows) + 1) * tables.count, buckets.ravel()
                ),
            }
            yield pa.record_batch(
                [*rows.columns, *new_columns.values()],
                names=[*rows.schema.names, *new_columns],
            )

    return distinct.mapInArrow(add_codes, f"{distinct.schema.toDDL()}, {_CODES_SCHEMA}")


def _candidate_pairs(
    tile: pa.Table, tables: _LshTables, match: VectorMatchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs whose upper confidence bound reaches the threshold.

    Skips pairs that are in the same clique or already collided in an earlier LSH table.
    """
    tune_allocator()
    codes = _to_matrix(tile["code"])
    factors = tile["factor"].to_numpy()
    scales = tile["step"].to_numpy()
    queries = _to_matrix(tile["query"]).view(np.int8)
    ids = tile["vec_id"].to_numpy()
    tile_ids = tile["tile"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(tile_ids == tile[name][0].as_py()) for name in ("low", "high")
    )
    rotated = queries[high_rows] * scales[high_rows, None]
    is_cross_tile = tile["low"][0] != tile["high"][0]
    cliques = tile["clique"].to_numpy()
    # The second term is the query vector's quantization error, with a step size of at most 1/127.
    error = np.hypot(
        standard_error(factors, queries.shape[1], match.threshold),
        1 / (127 * math.sqrt(12) * factors),
    )
    cutoffs = match.threshold - match.deviations * error
    earlier_buckets = tables.buckets(queries)[:, : tile["table_no"][0].as_py()].T.copy()
    for start in range(0, len(low_rows), _CHUNK_ROWS):
        chunk = low_rows[start : start + _CHUNK_ROWS]
        is_candidate = (
            estimate_cosine(codes[chunk], factors[chunk], rotated)
            >= cutoffs[chunk, None]
        )
        left, right = np.divmod(np.flatnonzero(is_candidate), len(high_rows))
        left, right = chunk[left], high_rows[right]
        is_new = ((ids[left] < ids[right]) | is_cross_tile) & (
            cliques[left] != cliques[right]
        )
        for buckets in earlier_buckets:
            left, right = left[is_new], right[is_new]
            is_new = buckets[left] != buckets[right]
        yield left[is_new], right[is_new]


def _assignments_to_verify(
    tile: pa.Table, tables: _LshTables, match: VectorMatchConfig
) -> pa.Table:
    """Return the tile assignments of vectors whose full embeddings are needed for exact verification."""
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _candidate_pairs(tile, tables, match):
        is_candidate[left] = is_candidate[right] = True
    return tile.select([*_TILE_PAIR_KEYS, "tile", "vec_id", "clique"]).filter(
        is_candidate
    )


def _verify_tile(
    tile: pa.Table, tables: _LshTables, match: VectorMatchConfig
) -> pa.Table:
    """Verify candidates with exact cosines. Return each linked vector's component root and link count within the tile."""
    unit_vectors = _unit(_to_matrix(tile["embedding"]))
    copies = tile["copies"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    chunk_size = (1 << 18) // unit_vectors.shape[1] + 1
    for left, right in _candidate_pairs(tile, tables, match):
        is_match = np.zeros(len(left), bool)
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_match[chunk] = (
                np.einsum(
                    "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
                )
                >= match.threshold
            )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = label_components(len(tile), roots[left], roots[right])[roots]
    return pa.table({"vec_id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )

"""Shared helpers for document comparison operators: deduplication by id and byte span removal."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, to_json, when

from wakemap.llm.arrays import merge_intervals
from wakemap.llm.batches import make_text_udf
from wakemap.llm.scratch import broadcast_if_small
from wakemap.llm.texts import Texts


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``content_col`` for each key."""
    non_null_df = df.filter(col(key_col).isNotNull())
    # Check the keys first to avoid shuffling the content when there are no duplicates.
    if non_null_df.groupBy(key_col).count().filter("count > 1").isEmpty():
        return non_null_df
    window_spec = Window.partitionBy(f"row.{key_col}").orderBy(
        desc(f"row.{content_col}"), to_json("row")
    )
    ranked_df = non_null_df.selectExpr("struct(*) AS row").withColumn(
        "place", row_number().over(window_spec)
    )
    return ranked_df.filter("place = 1").select("row.*")


def bytes_outside_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = True
) -> Column:
    """Return the UTF-8 bytes of ``text`` outside an array of half-open ``start, end`` byte ranges. Null counts as empty.

    With ``whole_characters``, partially covered characters are preserved so the result is valid UTF-8.
    """

    def strip_spans(column: pa.Array, span_lists: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        flat_spans = span_lists.flatten()
        row_indices = np.repeat(
            np.arange(len(column)),
            pc.list_value_length(span_lists).fill_null(0).to_numpy(),
        )
        row_indices, starts, ends = merge_intervals(
            row_indices,
            flat_spans.field("start").to_numpy(),
            flat_spans.field("end").to_numpy(),
        )
        if whole_characters:
            is_continuation_byte = np.append(texts.data >> 6 == 2, False)
            for _ in range(3):
                starts += is_continuation_byte[texts.offsets[row_indices] + starts] & (
                    starts < ends
                )
                ends -= is_continuation_byte[texts.offsets[row_indices] + ends] & (
                    starts < ends
                )
        return texts.without(row_indices, starts, ends).to_arrow()

    return make_text_udf(strip_spans, "binary")(text, spans)


def join_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join each document, as the struct ``row``, to its ``spans`` in a materialized table (empty if unmatched)."""
    lookup_df = broadcast_if_small(
        spans.select("doc_id", "spans"), "1 + size(spans) div 4"
    )
    joined_df = (
        deduplicate_by_key(docs)
        .selectExpr("doc_id", "struct(*) AS row")
        .join(lookup_df, "doc_id", "left")
    )
    return joined_df.selectExpr("row", "nvl(spans, array()) AS spans")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the characters covered by each document's ``spans`` from its ``text``. Other columns are unchanged."""
    remaining_text = when(
        col("row.text").isNotNull(),
        bytes_outside_spans("row.text", "spans").cast("string"),
    )
    columns = [
        (remaining_text if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return join_spans(docs, spans).select(*columns)

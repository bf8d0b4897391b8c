"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakemap.execution import create_local_df

# Column names that the operators also use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "address block_order bucket bytes class_id copies count digest epoch held_out id key lang_pred links part party"
    " place plan rank root row score section seed share spans tile tokens weight"
).split()
SYLLABLES = "ka lo mi su ter an bré öl ñu zha qui 語".split()


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, count, syllables))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return the text with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"x{rng.getrandbits(30)}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with the operators' own columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(create_local_df(spark, rows, schema).coalesce(2))


def with_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return the documents as rows, plus edge cases that must not affect the result.

    These are an exact duplicate, duplicate ids with null and truncated text, and a null id.
    """
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [
        *texts.items(),
        (doc_id, text),
        (doc_id, None),
        (doc_id, text[:-1]),
        (None, text),
    ]


def shingle_list(text: str | bytes | None, width: int = 5) -> list[tuple]:
    tokens = (text.encode() if isinstance(text, str) else text or b"").lower().split()
    return [
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    ]


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    root_by_node = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((root_by_node[left], root_by_node[right]))
        if low != high:
            root_by_node = {
                node: low if root == high else root
                for node, root in root_by_node.items()
            }
    return root_by_node

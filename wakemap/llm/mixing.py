"""Temperature sampling: flatten the token distribution across sources and sample a corpus with the resulting weights.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. Its token quota is
filled by full epochs followed by one partial epoch. Each epoch reads the source's document blocks in a
different pseudorandom order, and the partial epoch stops when the quota is exhausted.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from wakemap.llm.scratch import Scratch, materialize_result, broadcast_if_small

WORD_COUNT = r"regexp_count(text, '\\S+')"
_BISECTIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a data mixture.

    ``entropy`` is the target entropy of the weights in bits, by default midway between that of the corpus and that
    of uniform weights. ``max_epochs`` limits how often a source is repeated and takes precedence over ``entropy``.
    ``budget`` is the number of tokens to sample and defaults to the corpus total.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None


def find_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Find the exponent in [0, 1] that meets ``target``, given ``source_counts[i]`` sources of ``tokens[i]`` tokens each."""
    total = float(source_counts @ tokens)
    budget = total if target.budget is None else target.budget
    if not 0 <= budget <= target.max_epochs * total:
        raise ValueError(
            f"a budget of {budget} does not fit in {target.max_epochs} epochs of {total:.0f} tokens"
        )

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

    target_entropy = (
        (entropy(0) + entropy(1)) / 2 if target.entropy is None else target.entropy
    )
    entropy_exponent = _bisect_threshold(
        lambda exponent: entropy(exponent) < target_entropy
    )
    min_exponent = _bisect_threshold(
        lambda exponent: (weights(exponent) * budget / tokens).max()
        <= target.max_epochs
    )
    return max(entropy_exponent, min_exponent)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] that satisfies a monotonic predicate. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def compute_source_weights(totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns. Expects one row per source with a positive ``tokens`` count."""
    # Safe to collect: N tokens allow at most sqrt(2N) distinct totals, regardless of the number of sources.
    histogram = np.array(
        sorted(totals.groupBy("tokens").count().collect()), float
    ).reshape(-1, 2)
    tokens, source_counts = histogram.T
    exponent = find_exponent(tokens, source_counts, target) if len(tokens) else 1.0
    budget = float(source_counts @ tokens) if target.budget is None else target.budget
    weight = F.pow("tokens", exponent) / float(source_counts @ tokens**exponent)
    return totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
        }
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: str = WORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to match the target mixture, based on ``doc_id``, ``source`` and ``tokens``.

    ``tokens`` is a SQL expression; null and negative values count as 0. Adds or replaces the per-source sort keys
    ``epoch``, ``block_order`` and ``doc_order``, along with ``weight`` and ``exponent``. A source never exceeds
    its quota and falls short by less than one document.

    Null is treated as a regular source, and sources with no tokens are dropped. Empty documents use no quota and
    are sampled with their blocks. Rows with the same source and ``doc_id`` (including null) are sampled together.
    Empty input produces empty output. Texts are shuffled only if there are too many sources to broadcast.
    """
    with Scratch() as scratch:
        doc_sizes = scratch.store(
            docs.selectExpr(
                "doc_id", "source", f"greatest(CAST({tokens} AS long), 0) AS tokens"
            )
        )
        # Use sqrt(document count) blocks per source to keep both the block count and the block size small.
        totals = doc_sizes.groupBy("source").agg(
            F.sum("tokens").alias("tokens"), expr("ceil(sqrt(count(*))) AS blocks")
        )
        plans = compute_source_weights(totals.filter("tokens > 0"), target).selectExpr(
            "source",
            "blocks",
            "weight",
            "exponent",
            "quota div tokens AS last_epoch",
            "quota % tokens AS unspent",
        )
        plans = scratch.store(plans)

        block_order = _block_sort_key(col("plan.last_epoch"), seed)
        plans = scratch.store(
            _find_budget_cutoff(
                _join_plans(doc_sizes, plans), block_order, "last_block"
            )
        )
        last_blocks = _join_plans(doc_sizes, plans).filter(
            block_order == col("plan.last_block")
        )
        plans = materialize_result(
            _find_budget_cutoff(last_blocks, _doc_sort_key(seed), "first_unread")
        )

    with_epochs = _join_plans(docs, plans).withColumn(
        "epoch", expr("explode(sequence(0L, plan.last_epoch))")
    )
    with_sort_keys = with_epochs.withColumns(
        {
            "block_order": _block_sort_key(col("epoch"), seed),
            "doc_order": _doc_sort_key(seed),
        }
    )
    sampled = with_sort_keys.filter(
        "array(epoch, block_order, doc_order) < array(plan.last_epoch, plan.last_block, plan.first_unread)"
    )
    added_cols = ["epoch", "block_order", "doc_order", "weight", "exponent"]
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    return sampled.select(
        *passthrough_cols,
        "epoch",
        "block_order",
        "doc_order",
        "plan.weight",
        "plan.exponent",
    )


def _join_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each row to its source's plan, using ``row`` and ``plan`` structs to avoid column name collisions."""
    lookup = broadcast_if_small(plans.selectExpr("struct(*) AS plan"))
    return df.selectExpr("struct(*) AS row").join(
        lookup, expr("row.source <=> plan.source")
    )


def _doc_sort_key(seed: int) -> Column:
    return xxhash64(lit(seed), "row.doc_id")


def _block_sort_key(epoch: Column, seed: int) -> Column:
    return xxhash64(
        lit(seed), "plan.source", epoch, pmod(_doc_sort_key(seed), col("plan.blocks"))
    )


def _find_budget_cutoff(df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
    """Return each plan with the first ``sort_key`` that would exceed its budget and the tokens left before that key."""
    costs = df.groupBy("plan", sort_key.alias(output_col)).agg(
        F.sum("row.tokens").alias("cost")
    )
    preceding_cost = F.sum("cost").over(
        Window.partitionBy("plan.source").orderBy(output_col)
    ) - col("cost")
    cutoffs = costs.withColumn("rest", col("plan.unspent") - preceding_cost).filter(
        "0 <= rest AND rest < cost"
    )
    return (
        cutoffs.select("plan.*", output_col, "rest")
        .drop("unspent")
        .withColumnRenamed("rest", "unspent")
    )

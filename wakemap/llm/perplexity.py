"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh 2006).

Each context word has a Chinese restaurant whose customers are the tokens that follow it, and each customer's dish
is its word type. Every table in these restaurants is a customer in one shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. The end-of-text token is treated like any other
token and also serves as the context of a document's first word.

Seating arrangements are sampled with blocked Gibbs sampling. Given the current table counts, each sweep first
samples the parent's seating, its word probabilities, and one auxiliary gamma variable per restaurant. All dishes
in all restaurants are then conditionally independent, so they are resampled in parallel in the blocks that store
them, and no task holds a whole restaurant. A bigram that occurs once always has exactly one table and is excluded
from the sweeps. Nothing is pruned. A token's probability is its mean predictive probability over the last few
samples.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nvl

from wakemap.llm.arrays import (
    GOLDEN_GAMMA,
    argmin_by_group,
    mix64,
    lengths_to_offsets,
    parent_indices,
)
from wakemap.llm.blocks import (
    BlockConfig,
    Blocks,
    build_document_blocks,
    map_blocks,
    reply_to_senders,
    shuffle_by_key,
    blocks_to_df,
)
from wakemap.llm.documents import deduplicate_by_key
from wakemap.llm.packing import Arrays
from wakemap.llm.scratch import Scratch, materialize_result
from wakemap.llm.seating import sample_table_counts
from wakemap.llm.texts import Texts, split_words

SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double,"
    " perplexity double"
)
_END_TOKEN_HASH = GOLDEN_GAMMA
_WORD_STAT_COLUMNS = ("joined_in", "joined_for", "parent_tables")
# Number of blocks per shard when shuffling words. Bigrams are several times as numerous.
_BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters of the context and parent restaurants, and the numbers of burn-in and sampling sweeps."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


class _ParentTotals(NamedTuple):
    """Total customer and table counts of the parent restaurant."""

    customers: int
    tables: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    model: PitmanYor = PitmanYor(),
    blocking: BlockConfig = BlockConfig(6 << 20),
) -> DataFrame:
    """Train on all documents that are not ``held_out`` (null counts as false), and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Tokens are identified
    by 64-bit hashes. ``score`` is the text's log10 probability, and ``perplexity`` its inverse probability per token.
    ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing. ``n_known`` counts
    the tokens that occur among the ``train_tokens``.

    A null or empty text has only the end-of-text token. With no training data, every token is the unknown word and
    has probability 1. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other columns are
    ignored, and empty input returns an empty DataFrame. The result does not depend on input partitioning.
    """
    if not (
        0 < model.discount < 1 and 0 < model.parent_discount < 1 and model.samples > 0
    ):
        raise ValueError(
            "discounts lie between 0 and 1, and at least one sweep is averaged"
        )
    is_held_out = lit(False) if held_out is None else nvl(held_out, lit(False))
    docs = deduplicate_by_key(
        docs.select("doc_id", "text", is_held_out.alias("held_out"))
    )
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], SCORES_SCHEMA)
    with Scratch() as scratch:
        blocks = build_document_blocks(docs, _tokenize, blocking).stored(scratch)
        num_shards = blocks.count // _BLOCKS_PER_SHARD + 1
        pair_counts = reply_to_senders(
            _sum_counts_and_assign_owners,
            shuffle_by_key(_pair_counts, blocks.count, blocks),
        ).stored(scratch)
        word_counts = reply_to_senders(
            _sum_counts_and_assign_owners,
            shuffle_by_key(_word_counts, num_shards, blocks),
        ).stored(scratch)
        seating = map_blocks(
            partial(_init_seating, model), blocks, pair_counts, word_counts
        ).stored(scratch)
        # Embed the counts so that each block can look up its repeated bigrams without being shuffled with the requests.
        raw_blocks, blocks = blocks, map_blocks(
            _with_counts, blocks, pair_counts, word_counts
        ).stored(scratch)
        scratch.release(raw_blocks.table, pair_counts.table, word_counts.table)
        num_tokens, vocab_size, *_ = totals = _compute_corpus_totals(seating)

        parents = []
        rng = np.random.default_rng(model.seed)
        for sweep in range(model.burn_in + model.samples):
            parent = _ParentTotals(*totals[2:])
            parent_gamma = rng.gamma(
                model.parent_strength / model.parent_discount + parent.tables
            )
            sample_factors = partial(
                _sample_word_factors, model, sweep, parent, parent_gamma, vocab_size
            )
            word_factors = reply_to_senders(
                sample_factors, shuffle_by_key(_table_counts, num_shards, seating)
            )
            previous_seating, seating = seating, map_blocks(
                partial(_run_gibbs_sweep, model, sweep), seating, word_factors
            ).stored(scratch)
            scratch.release(previous_seating.table)
            totals = _compute_corpus_totals(seating)
            parents.append(parent._replace(tables=totals[3]))

        requests = shuffle_by_key(_repeated_pair_keys, 2 * num_shards, blocks)
        stats = shuffle_by_key(_pair_stats, 2 * num_shards, seating)
        pair_stats = reply_to_senders(
            partial(_look_up_stats, ["summed_tables"]), requests, stats
        ).stored(scratch)
        stat_names = [
            f"{name}_{sample}"
            for name in _WORD_STAT_COLUMNS
            for sample in range(model.samples)
        ]
        requests, stats = shuffle_by_key(
            _word_keys, num_shards, blocks
        ), shuffle_by_key(partial(_word_stats, stat_names), num_shards, seating)
        word_stats = reply_to_senders(
            partial(_look_up_stats, stat_names), requests, stats
        ).stored(scratch)
        scratch.release(seating.table)
        score_fn = partial(
            _score_block, model, parents[model.burn_in :], num_tokens, vocab_size
        )
        return materialize_result(
            blocks_to_df(score_fn, SCORES_SCHEMA, blocks, pair_stats, word_stats)
        )


def _tokenize(rows: pa.Table) -> Arrays:
    """Tokenize a block into distinct word hashes (``words``) and indices into them (``tokens``)."""
    hashes, lengths = [], []
    for _, texts in Texts.of(rows["text"]).parts():
        words = split_words(texts)
        hashes.append(np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH))
        lengths.append(np.diff(words.offsets) + 1)
    unique_hashes, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
    metadata = {
        "doc_id": rows["doc_id"].to_numpy().astype(np.int64),
        "held_out": rows["held_out"].to_numpy(),
    }
    offsets = lengths_to_offsets(np.concatenate(lengths))
    return {
        **metadata,
        "offsets": offsets,
        "words": unique_hashes,
        "tokens": tokens.astype(np.int32),
    }


def _pair_keys(words: np.ndarray, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    return mix64(words[context] * GOLDEN_GAMMA + words[dish])


def _index_pairs(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct bigram keys and each token's index into them. Every text follows an end token."""
    return np.unique(
        _pair_keys(block["words"], np.roll(block["tokens"], 1), block["tokens"]),
        return_inverse=True,
    )


def _count_training_tokens(block: Arrays, indices: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(
        indices[np.repeat(~block["held_out"], np.diff(block["offsets"]))],
        minlength=size,
    )


def _pair_counts(_: int, block: Arrays) -> Arrays:
    keys, pair_idx = _index_pairs(block)
    return {"key": keys, "count": _count_training_tokens(block, pair_idx, len(keys))}


def _word_counts(_: int, block: Arrays) -> Arrays:
    return {
        "key": block["words"],
        "count": _count_training_tokens(block, block["tokens"], len(block["words"])),
    }


def _sum_by_group(group_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_idx, values).astype(np.int64)


def _sum_counts_and_assign_owners(_: int, asked: Arrays) -> Arrays:
    """Sum each key's count over the corpus, and pseudorandomly pick one block containing the key as its owner."""
    keys, key_idx = np.unique(asked["key"], return_inverse=True)
    is_owner = np.zeros(len(key_idx), bool)
    is_owner[
        argmin_by_group(
            key_idx, len(keys), mix64(asked["key"] + asked["sender"].view(np.uint64))
        )
    ] = True
    return {"count": _sum_by_group(key_idx, asked["count"])[key_idx], "owned": is_owner}


def _init_seating(
    model: PitmanYor, _: int, block: Arrays, pairs: Arrays, words: Arrays
) -> Arrays:
    """Initialize state for the repeated bigrams and in-vocabulary words a block owns, using power-law table counts."""
    keys, pair_idx = _index_pairs(block)
    pair_mask = pairs["owned"] & (pairs["count"] > 1)
    token_idx = argmin_by_group(pair_idx, len(keys))[pair_mask]
    customers = pairs["count"][pair_mask]
    context = block["tokens"][token_idx - 1]
    dish = block["tokens"][token_idx]
    is_owned = words["owned"] & (words["count"] > 0)
    is_needed = is_owned.copy()
    is_needed[context] = is_needed[dish] = True
    compact_idx = np.cumsum(is_needed) - 1
    tables = np.rint(customers**model.discount).astype(np.int64)
    num_tokens = words["count"][is_owned].sum()
    return {
        "words": block["words"][is_needed],
        "count": (words["count"] * is_owned)[is_needed],
        "context": compact_idx[context],
        "dish": compact_idx[dish],
        "customers": customers,
        "tables": tables,
        "summed_tables": np.zeros_like(tables),
        "totals": np.array(
            [
                num_tokens,
                is_owned.sum(),
                num_tokens - (customers - tables).sum(),
                is_owned.sum(),
            ]
        ),
    }


def _with_counts(_: int, block: Arrays, pairs: Arrays, words: Arrays) -> Arrays:
    return {**block, "pair_count": pairs["count"], "word_count": words["count"]}


def _compute_corpus_totals(seating: Blocks) -> tuple[int, ...]:
    """Return the token count, vocabulary size, and parent customer and table counts, summed over all blocks."""
    totals_df = blocks_to_df(
        lambda _, block: block["totals"][:, None],
        "a long, b long, c long, d long",
        seating,
    )
    return tuple(totals_df.groupBy().sum().first())


def _table_counts(_: int, block: Arrays) -> Arrays:
    """Count the customers that joined an existing table, by context (``joined_in``) and by dish (``joined_for``)."""
    joined = block["customers"] - block["tables"]
    num_words = len(block["words"])
    joined_in, joined_for = (
        np.bincount(block[role], joined, num_words).astype(np.int64)
        for role in ("context", "dish")
    )
    return {
        "key": block["words"],
        "count": block["count"],
        "joined_in": joined_in,
        "joined_for": joined_for,
    }


def _sample_word_factors(
    model: PitmanYor,
    sweep: int,
    parent: _ParentTotals,
    openness: float,
    vocabulary: int,
    shard: int,
    asked: Arrays,
) -> Arrays:
    """Resample the parent's table counts, then sample each word's context and dish factors of the per-table weight.

    ``openness`` is the parent restaurant's auxiliary gamma variable.
    """
    rng = np.random.default_rng([model.seed, sweep, shard, 0])
    keys, word_idx = np.unique(asked["key"], return_inverse=True)
    count, joined_in, joined_for = (
        _sum_by_group(word_idx, asked[name])
        for name in ("count", "joined_in", "joined_for")
    )
    log_table_weight = np.full(
        len(keys), math.log(model.parent_discount * openness / (vocabulary + 1))
    )
    parent_tables = sample_table_counts(
        count - joined_for, log_table_weight, model.parent_discount, rng
    )
    weight = _parent_weight(
        model, parent, vocabulary, count - joined_for, parent_tables
    )
    dish_factor = rng.gamma(weight) / (model.parent_strength + parent.customers)
    context_factor = (
        rng.gamma(model.strength / model.discount + count - joined_in) * model.discount
    )
    stats = {
        "joined_in": joined_in,
        "joined_for": joined_for,
        "parent_tables": parent_tables,
    }
    return {
        "as_dish": np.log(np.maximum(dish_factor, 1e-300)).astype(np.float32)[word_idx],
        "as_context": np.log(context_factor).astype(np.float32)[word_idx],
        **{
            name: values[word_idx] * (asked["count"] > 0)
            for name, values in stats.items()
        },
    }


def _parent_weight(
    model: PitmanYor,
    parent: _ParentTotals,
    vocabulary: int,
    customers: np.ndarray,
    tables: np.ndarray,
) -> np.ndarray:
    """Return the parent's predictive word probabilities, scaled by the sum of its strength and customer count."""
    new_table_weight = (
        model.parent_strength + model.parent_discount * parent.tables
    ) / (vocabulary + 1)
    return customers - model.parent_discount * tables + new_table_weight


def _run_gibbs_sweep(
    model: PitmanYor, sweep: int, address: int, block: Arrays, drawn: Arrays
) -> Arrays:
    """Record the current state as a sample if burn-in is complete, then resample every bigram's table count."""
    block, sample = dict(block), sweep - model.burn_in
    if sample >= 0:
        block["summed_tables"] = block["summed_tables"] + block["tables"]
        block |= {
            f"{name}_{sample}": drawn[name][block["count"] > 0]
            for name in _WORD_STAT_COLUMNS
        }
    log_table_weight = (
        drawn["as_context"][block["context"]].astype(float)
        + drawn["as_dish"][block["dish"]]
    )
    rng = np.random.default_rng([model.seed, sweep, address, 1])
    tables = sample_table_counts(
        block["customers"], log_table_weight, model.discount, rng
    )
    num_tokens, vocab_size = block["totals"][:2]
    totals = [
        num_tokens,
        vocab_size,
        num_tokens - (block["customers"] - tables).sum(),
        drawn["parent_tables"].sum(),
    ]
    return {**block, "tables": tables, "totals": np.array(totals)}


def _word_keys(_: int, block: Arrays) -> Arrays:
    return {"key": block["words"]}


def _repeated_pair_keys(_: int, block: Arrays) -> Arrays:
    return {"key": _index_pairs(block)[0][block["pair_count"] > 1]}


def _word_stats(names: list[str], _: int, block: Arrays) -> Arrays:
    return {
        "key": block["words"][block["count"] > 0],
        **{name: block[name] for name in names},
    }


def _pair_stats(_: int, block: Arrays) -> Arrays:
    return {
        "key": _pair_keys(block["words"], block["context"], block["dish"]),
        "summed_tables": block["summed_tables"],
    }


def _look_up_stats(names: list[str], _: int, asked: Arrays, facts: Arrays) -> Arrays:
    """Look up the named statistics for each requested key, defaulting to zero for missing keys."""
    order = np.argsort(facts["key"])
    keys = np.append(facts["key"][order].astype(np.uint64), np.uint64(0))
    indices = np.searchsorted(keys[:-1], asked["key"])
    indices[keys[indices] != asked["key"]] = len(order)
    return {name: np.append(facts[name][order], 0)[indices] for name in names}


def _score_block(
    model: PitmanYor,
    parents: list[_ParentTotals],
    tokens: int,
    vocabulary: int,
    _: int,
    block: Arrays,
    pair_facts: Arrays,
    word_facts: Arrays,
) -> tuple:
    dish = block["tokens"]
    context = np.roll(block["tokens"], 1)
    count = block["word_count"]
    tables = np.minimum(block["pair_count"], 1.0)
    tables[block["pair_count"] > 1] = pair_facts["summed_tables"] / model.samples
    weight = (block["pair_count"] - model.discount * tables)[_index_pairs(block)[1]]
    for sample, parent in enumerate(parents):
        joined_in, joined_for, parent_tables = (
            word_facts[f"{name}_{sample}"] for name in _WORD_STAT_COLUMNS
        )
        backoff_weight = (model.strength + model.discount * (count - joined_in)) / (
            model.parent_strength + parent.customers
        )
        parent_weight = _parent_weight(
            model, parent, vocabulary, count - joined_for, parent_tables
        )
        weight += backoff_weight[context] * parent_weight[dish] / model.samples

    doc_idx = parent_indices(block["offsets"])
    lengths = np.diff(block["offsets"])
    score = np.bincount(doc_idx, np.log10(weight / (model.strength + count[context])))
    base_score = np.bincount(
        doc_idx, np.log10((count + 1) / (tokens + vocabulary + 1))[dish]
    )
    num_known = _sum_by_group(doc_idx, count[dish] > 0)
    train_tokens = np.full(len(lengths), tokens)
    return (
        block["doc_id"],
        block["held_out"],
        lengths,
        num_known,
        train_tokens,
        base_score,
        score,
        10 ** (-score / lengths),
    )

"""Sample SentencePiece segmentations without replacement and decode them.

A text's lattice contains every segmentation into vocabulary pieces, weighted by the product of the piece
probabilities. Adding Gumbel noise to every path's log probability and taking the top ``k`` is equivalent to sampling
without replacement (Kool, van Hoof and Welling 2019). A* search finds these paths top-down (Maddison, Tarlow and
Minka 2014): a set of paths is ranked by its maximum perturbed score, which is itself a Gumbel variable located at
the set's log probability, and the backward pass over the lattice computes that probability exactly.
"""

import heapq
import math
import os
import random
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from wakemap.llm.arrays import (
    GOLDEN_GAMMA,
    dense_ranks,
    argmin_by_group,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    runs,
    uniform,
)
from wakemap.llm.batches import split_batches, to_list_array
from wakemap.llm.texts import Texts, hash_spans

DEFAULT_MODEL = "piece_bpe_32k.model"
SAMPLES_SCHEMA = "rank int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
_SPACE = ord(" ")
# Costs are negative log probabilities in fixed-point units of this size, so sums are order-independent.
_COST_UNIT = 2.0**-32
_NO_EDGE = -1


class Vocabulary(NamedTuple):
    """A SentencePiece vocabulary: each piece's UTF-8 ``spelling`` (with literal spaces) and ``log_prob``, by id.

    ``byte_ids`` maps each byte to its fallback piece. ``arcs`` is a trie of the normal pieces, stored as
    (byte, state, next state) rows with the root at state 1. ``accepts`` maps a state to the piece ending there, or -1.
    """

    spelling: np.ndarray
    offsets: np.ndarray
    log_prob: np.ndarray
    byte_ids: np.ndarray
    arcs: np.ndarray
    accepts: np.ndarray


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model with byte fallback, by default from ``$TOKENIZER_DIR``.

    A unigram model's scores are log probabilities. A BPE model only provides a merge order, so probabilities are
    derived using Zipf's law. Texts are prefixed with a space but not normalized, so decoding is lossless.
    """
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    piece_bytes = []
    byte_ids = {}
    arcs = {}
    piece_by_state = {}
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:-1]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(
                piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            )
            state = 1
            for byte in piece_bytes[-1]:
                state = arcs.setdefault((byte, state), len(arcs) + 2)
            piece_by_state[state] = piece_id
    if len(byte_ids) < 256 or any(
        b" " in encoded.lstrip(b" ") for encoded in piece_bytes
    ):
        raise ValueError(
            "the model needs byte fallback, and no piece may span two words"
        )

    scores = np.array(
        [model.get_score(piece_id) for piece_id in range(len(piece_bytes))]
    )
    normal_ids = list(piece_by_state.values())
    if (scores == np.round(scores)).all():
        zipf = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf / zipf[normal_ids].sum())
    scores[list(byte_ids.values())] = scores[normal_ids].min()
    accepts = np.full(len(arcs) + 2, -1, np.int32)
    accepts[list(piece_by_state)] = normal_ids
    texts = Texts.of(pa.array(piece_bytes))
    fallback_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
    arc_rows = np.array(
        [(*source, target) for source, target in arcs.items()], np.int32
    )
    return Vocabulary(
        texts.data, texts.offsets, scores, fallback_ids, arc_rows, accepts
    )


def sample_segmentations(
    df: DataFrame,
    vocabulary: Vocabulary,
    num_samples: int = 3,
    alpha: float = 0.5,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample distinct segmentations of each full ``text``, one row each with its ``key`` and draw order (``rank``).

    ``alpha`` scales the piece log probabilities; lower values give more diverse samples. ``log_prob`` is normalized
    over all segmentations of the text. ``log_inclusion`` is the log inclusion probability, conditioned on the next
    best perturbed score; weighting by ``exp(log_prob - log_inclusion)`` makes sums over the samples unbiased.
    ``round_trip`` indicates whether ``ids`` decode to the original text.

    Sampling depends only on the text, the ``key`` (which may be null) and the ``seed``, so duplicate rows get the same
    samples. A text with fewer than ``num_samples`` segmentations yields all of them; a null or empty text yields only
    the empty segmentation. Other columns are ignored, and empty input produces empty output.
    """
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocab_broadcast.value)
        trie = None
        for batch in split_batches(batches, "text", 1 << 19):
            trie = _build_dense_trie(vocab) if trie is None else trie
            texts = Texts.of(batch["text"])
            samples = _sample_paths(
                _Lattice(texts, vocab, trie, alpha),
                batch["seed"].to_numpy().view(np.uint64),
                num_samples,
            )
            for rank, (ids, offsets, log_prob, log_inclusion) in enumerate(samples, 1):
                round_trip = pc.equal(
                    _decode(ids, offsets, vocab).to_arrow(), texts.to_arrow()
                )
                columns = (
                    np.full(len(batch), rank, np.int32),
                    to_list_array(offsets, ids),
                    log_prob,
                    log_inclusion,
                    round_trip,
                )
                yield pa.record_batch(
                    [batch["key"], *columns], names=schema.names
                ).filter(~np.isnan(log_prob))

    schema = StructType([df.schema[key], *StructType.fromDDL(SAMPLES_SCHEMA)])
    seeded_df = df.select(
        col(key).alias("key"), "text", xxhash64(lit(seed), key).alias("seed")
    )
    return seeded_df.mapInArrow(encode_batches, schema)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text. Null, control and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_batch(column: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        flat_ids = column.flatten().fill_null(-1).to_numpy()
        chunks = (
            offsets[start : end + 1] for start, end in chunk_ranges(offsets, 1 << 18)
        )
        return pa.concat_arrays(
            [
                _decode(
                    flat_ids[bounds[0] : bounds[-1]], bounds - bounds[0], vocabulary
                ).to_arrow()
                for bounds in chunks
            ]
        )

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


def _decode(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> Texts:
    starts = vocabulary.offsets.take(ids, mode="clip")
    lengths = vocabulary.offsets.take(ids + np.int64(1), mode="clip") - starts
    decoded = Texts(
        vocabulary.spelling[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[offsets],
    )
    non_empty = np.flatnonzero(decoded.lengths)
    space_prefixed = non_empty[decoded.data[decoded.offsets[non_empty]] == _SPACE]
    return decoded.without(
        space_prefixed, np.zeros_like(space_prefixed), np.ones_like(space_prefixed)
    )


def _build_dense_trie(vocabulary: Vocabulary) -> np.ndarray:
    """Build the trie's transition table, indexed by byte and state; 0 means no transition."""
    trie = np.zeros(
        (256, len(vocabulary.accepts)), np.min_scalar_type(len(vocabulary.accepts))
    )
    byte, state, target = vocabulary.arcs.T
    trie[byte, state] = target
    return trie


class _Lattice:
    """Segmentation lattices for a batch of texts, built once per distinct word.

    Text ``i``, prefixed with a space, occupies byte positions ``offsets[i]:offsets[i + 1]``. Each position maps to a
    ``node`` and is a ``cut`` if every path passes through it. Node ``n`` has the outgoing edges
    ``first[n]:first[n + 1]``, longest first. Each edge has a ``piece``, a ``length``, a probability conditioned on
    the node (``chance``) and the corresponding ``cost``.
    """

    def __init__(
        self, texts: Texts, vocabulary: Vocabulary, trie: np.ndarray, alpha: float
    ) -> None:
        non_empty = texts.lengths > 0
        data = np.insert(texts.data, texts.offsets[:-1][non_empty], _SPACE)
        self.offsets = lengths_to_offsets(texts.lengths + non_empty)
        is_word_start = data == _SPACE
        is_word_start[1:] &= data[:-1] != _SPACE
        is_word_start[self.offsets[:-1][non_empty]] = True
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(data))
        word_ids = dense_ranks(hash_spans(data, starts, lengths))
        unique_idx = argmin_by_group(word_ids, word_ids.max(initial=-1) + 1)
        words = Texts(
            data[concat_ranges(starts[unique_idx], lengths[unique_idx])],
            lengths_to_offsets(lengths[unique_idx]),
        )

        matches = _find_piece_matches(words, vocabulary, trie)
        size = len(words.data)
        out_degree = np.zeros(size, np.int64)
        furthest_end = np.zeros(size + 1, np.int64)
        for length, positions, _ in matches:
            out_degree[positions] += 1
            furthest_end[positions + 1] = positions + length
        is_cut = np.maximum.accumulate(furthest_end) == np.arange(size + 1)
        cuts = np.flatnonzero(is_cut)
        distance = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(size)

        # Number nodes by their distance to the next cut, so each step of the backward pass is a contiguous slice.
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
        )
        node = np.empty(size + 1, np.int64)
        node[order] = np.arange(size)
        self.first = lengths_to_offsets(out_degree[order])
        self.piece, target = np.empty(self.first[-1], np.int32), np.empty(
            self.first[-1], np.int64
        )
        target_by_pos = np.where(is_cut, size, node)
        write_idx = self.first[node[:-1] + 1]
        for length, positions, pieces in matches:
            edges = write_idx[positions] = write_idx[positions] - 1
            self.piece[edges], target[edges] = pieces, target_by_pos[positions + length]
        self.length = np.diff(vocabulary.offsets)[self.piece]
        self._weigh(
            alpha * vocabulary.log_prob[self.piece],
            target,
            lengths_to_offsets(runs(distance[order])[1]).tolist(),
        )

        word_positions = np.append(
            concat_ranges(words.offsets[word_ids], lengths), size
        )
        self.node = node[word_positions]
        self.cut = is_cut[word_positions]

    def _weigh(
        self, scores: np.ndarray, target: np.ndarray, level_offsets: list[int]
    ) -> None:
        """Run the backward pass, normalizing each edge's score over all paths from its node to the next cut."""
        out_degree = np.diff(self.first)
        log_beta = np.zeros(len(self.first))
        source = parent_indices(self.first)
        max_score = np.full(len(out_degree), -np.inf)
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(self.first[start], self.first[end])
            totals, node = scores[edges], source[edges]
            totals += log_beta[target[edges]]
            np.maximum.at(max_score, node, totals)
            log_beta[start:end] = max_score[start:end] + np.log(
                np.bincount(node - start, np.exp(totals - max_score[node]))
            )
            totals -= log_beta[node]
        self.chance = np.exp(scores)
        # Only a node's sole outgoing edge may have zero cost. The last entry is a sentinel for _NO_EDGE.
        self.cost = np.append(
            np.maximum(
                np.rint(scores / -_COST_UNIT).astype(np.int64), (out_degree > 1)[source]
            ),
            0,
        )

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one path per text, as the edge starting at each position. Vectorized over segments between cuts."""
        path = np.full(self.offsets[-1], _NO_EDGE, np.int64)
        pos = np.flatnonzero(self.cut[:-1])
        # Draws depend on the text's seed and the position within the text, not on the text's position in the batch.
        segment_counts = np.diff(np.searchsorted(pos, self.offsets))
        stream = (seeds - self.offsets[:-1].view(np.uint64) * GOLDEN_GAMMA).repeat(
            segment_counts
        )
        while len(pos):
            node = self.node[pos]
            edge = self.first[node]
            residual = (
                uniform(mix64(stream + pos.view(np.uint64) * GOLDEN_GAMMA))
                - self.chance[edge]
            )
            pending = np.flatnonzero(residual > 0)
            while len(
                pending := pending[edge[pending] + 1 < self.first[node[pending] + 1]]
            ):
                edge[pending] += 1
                residual[pending] -= self.chance[edge[pending]]
                pending = pending[residual[pending] > 0]
            path[pos] = edge
            pos = pos + self.length[edge]
            active = np.flatnonzero(~self.cut[pos])
            pos, stream = pos[active], stream[active]
        return path

    def open_edges(self, pos: int, excluded: tuple[int, ...]) -> dict[int, float]:
        """Return the probability of each outgoing edge at ``pos`` that is not ``excluded``."""
        node = self.node.item(pos)
        edges = range(self.first.item(node), self.first.item(node + 1))
        return {
            edge: max(self.chance.item(edge), 1e-300)
            for edge in edges
            if edge not in excluded
        }


def _find_piece_matches(
    words: Texts, vocabulary: Vocabulary, trie: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return (length, start positions, piece ids) by ascending length. Unmatched positions use byte fallback."""
    inside_word = np.ones(len(words.data) + 1, bool)
    inside_word[words.offsets] = False
    row_offsets = words.data.astype(np.int64) * trie.shape[1]
    trie = trie.reshape(-1)
    positions = np.arange(len(words.data))
    state = 1
    matches = []
    unmatched = np.ones(len(words.data), bool)
    while len(positions):
        length = len(matches) + 1
        state = trie[row_offsets[positions + (length - 1)] + state]
        pieces = vocabulary.accepts[state]
        hits = np.flatnonzero(pieces >= 0)
        matches.append((length, positions[hits], pieces[hits]))
        unmatched[positions[hits]] = False
        active = np.flatnonzero((state > 0) & inside_word[positions + length])
        positions = positions[active]
        state = state[active]
    return [
        (1, np.flatnonzero(unmatched), vocabulary.byte_ids[words.data[unmatched]]),
        *matches,
    ]


class _PathSet(NamedTuple):
    """The paths that share an earlier sample's prefix up to position ``place``, with this ``cost``, and then diverge.

    They diverge at ``place`` through an edge not in ``barred``, or anywhere from ``place`` onward if ``barred`` is
    None. ``share`` is their total probability conditioned on the prefix.
    """

    sample: int
    place: int
    cost: int
    barred: tuple[int, ...] | None
    share: float


def _sample_paths(
    lattice: _Lattice, seeds: np.ndarray, num_samples: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ids, offsets, log probabilities (NaN for missing samples) and log inclusion probabilities per rank."""
    paths = [
        lattice.draw(mix64(seeds + np.uint64(rank))) for rank in range(num_samples)
    ]
    prefix_costs = [lengths_to_offsets(lattice.cost[path]) for path in paths]
    log_prob = np.full((num_samples, len(seeds)), np.nan)
    thresholds = np.empty(len(seeds))
    bounds = lattice.offsets.tolist()
    for i, seed in enumerate(seeds.tolist()):
        costs, thresholds[i] = _perturbed_astar_search(
            lattice, paths, prefix_costs, bounds[i], bounds[i + 1], random.Random(seed)
        )
        log_prob[: len(costs), i] = [-cost * _COST_UNIT for cost in costs]
    margin = log_prob - thresholds
    log_inclusion = np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )
    for rank, path in enumerate(paths):
        positions = np.flatnonzero(path != _NO_EDGE)
        yield lattice.piece[path[positions]], np.searchsorted(
            positions, lattice.offsets
        ), log_prob[rank], log_inclusion[rank]


def _perturbed_astar_search(
    lattice: _Lattice,
    paths: list[np.ndarray],
    prefix_costs: list[np.ndarray],
    start: int,
    end: int,
    rng: random.Random,
) -> tuple[list[int], float]:
    """Run perturbed A* on one text and return the top paths' costs and the next best perturbed score.

    The best path in a set is distributed as an ordinary random draw from it. The n-th path found can therefore reuse
    the n-th presampled entry of ``paths`` from the first cut after its forced prefix. The prefix is overwritten
    in place.
    """
    if start == end:
        return [0], -math.inf
    heap, costs, tiebreaker = [], [], count()

    def push(path_set: _PathSet, score: float) -> None:
        heapq.heappush(heap, (-score, next(tiebreaker), path_set))

    def push_truncated(path_set: _PathSet, bound: float) -> None:
        """Push a non-empty set, scored by a Gumbel draw located at its log probability and truncated at ``bound``."""
        if path_set.share > 0:
            gumbel = (
                math.log(path_set.share / (rng.expovariate() or _COST_UNIT))
                - path_set.cost * _COST_UNIT
            )
            push(
                path_set,
                min(gumbel, bound) - math.log1p(math.exp(-abs(gumbel - bound))),
            )

    def extend_prefix(sample: int, edge: int, pos: int, cost: int) -> _PathSet:
        pos = pos + lattice.length.item(edge)
        cost = cost + lattice.cost.item(edge)
        return _PathSet(
            sample, pos, cost, None, -math.expm1((cost - costs[sample]) * _COST_UNIT)
        )

    push_truncated(_PathSet(0, start, 0, (), 1.0), math.inf)
    while heap and len(costs) < len(paths):
        neg_score, _, path_set = heapq.heappop(heap)
        sample, pos, cost, excluded, prob = path_set
        if excluded is None:
            # The set's best path diverges from the sample here or later, in proportion to each subset's probability.
            edge = paths[sample].item(pos)
            diverge_later = extend_prefix(sample, edge, pos, cost)
            diverge_here = _PathSet(
                sample,
                pos,
                cost,
                (edge,),
                -math.expm1((cost - diverge_later.cost) * _COST_UNIT),
            )
            selected, other = (
                (diverge_here, diverge_later)
                if rng.random() * prob < diverge_here.share
                else (diverge_later, diverge_here)
            )
            push(selected, -neg_score)
            push_truncated(other, -neg_score)
            continue
        sample = len(costs)
        paths[sample][start:pos] = paths[path_set.sample][start:pos]
        while excluded or not lattice.cut[pos]:
            edge_probs = lattice.open_edges(pos, excluded)
            (edge,) = rng.choices(list(edge_probs), list(edge_probs.values()))
            next_pos = pos + lattice.length.item(edge)
            paths[sample][pos:next_pos] = _NO_EDGE
            paths[sample][pos] = edge
            pos, cost, excluded = next_pos, cost + lattice.cost.item(edge), ()
        costs.append(
            cost + prefix_costs[sample].item(end) - prefix_costs[sample].item(pos)
        )
        edge = paths[sample].item(path_set.place)
        excluded = (*path_set.barred, edge)
        push_truncated(
            path_set._replace(
                barred=excluded,
                share=sum(lattice.open_edges(path_set.place, excluded).values()),
            ),
            -neg_score,
        )
        push_truncated(
            extend_prefix(sample, edge, path_set.place, path_set.cost), -neg_score
        )
    return costs, -heap[0][0] if heap else -math.inf

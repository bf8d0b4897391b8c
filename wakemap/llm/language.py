"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Implements the HeLI method (Jauhiainen et al. 2016). A word is a lowercased sequence of letters and combining marks.
A word found in any language profile is scored by its log frequency in each language. Other words get the mean
score of their longest n-grams found in any profile. The language with the highest mean word score is predicted.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    log10,
    row_number,
)

from wakemap.execution import create_local_df
from wakemap.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges, runs
from wakemap.llm.batches import (
    to_byte_strings,
    split_batches,
    to_struct_array,
    make_text_udf,
)
from wakemap.llm.texts import hash_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Default log10 frequency for a word or n-gram that is missing from a language profile.
_UNSEEN_LOG10 = -7.0
_WHOLE_WORD = 0
_SPACE = ord(" ")
# Unicode has no letters beyond its first four planes.
_MAX_CODE_POINT = 0x3FFFF


class _FeatureIndex(NamedTuple):
    """Inverted index of words or n-grams, sorted by hash. Feature i's languages are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language profiles. ``features[0]`` indexes whole words and ``features[n]`` indexes n-grams."""

    languages: tuple[str, ...]
    features: tuple[_FeatureIndex, ...]


def train_language_profiles(
    docs: DataFrame,
    sample_per_language: int = 5_000,
    max_ngram: int = 5,
    max_features: int = 1_200_000,
) -> LanguageProfiles:
    """Train word and n-gram frequency profiles on ``doc_id, text, lang`` rows with a non-null ``lang``.

    Languages with more than ``sample_per_language`` rows are downsampled to about that many by hashing ``doc_id``.
    Each language keeps its most frequent words and n-grams. ``max_features`` caps the total across languages to
    bound the size of the broadcast model. Rows are not deduplicated, and null texts contribute no features.
    """
    labelled = docs.filter("lang IS NOT NULL").select("doc_id", "text", "lang")
    lang_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, more than there are languages"
        )
    fractions = [
        (name, lang_id, sample_per_language / n_rows)
        for lang_id, (name, n_rows) in enumerate(lang_counts)
    ]
    fractions = create_local_df(
        docs.sparkSession, fractions, "lang string, id long, share double"
    )
    sample = labelled.join(broadcast(fractions), "lang")
    sample = sample.filter(
        "shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53) < share"
    ).select("id", "text")

    word_counts = sample.mapInArrow(
        _make_word_counter(), "language long, word string, count long"
    )
    word_counts = word_counts.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    ngram_sizes = word_counts.selectExpr(
        "*", f"explode(sequence(0, least({max_ngram}, length(word) + 2))) AS n"
    )
    positions = ngram_sizes.selectExpr(
        "*",
        f"explode(sequence(1, if(n = {_WHOLE_WORD}, 1, length(word) + 3 - n))) AS place",
    )
    feature = expr(
        f"if(n = {_WHOLE_WORD}, word, substring(concat(' ', word, ' '), place, n))"
    ).alias("feature")
    counts = (
        positions.groupBy("language", "n", feature)
        .agg(F.sum("count").alias("count"))
        .filter("feature != ' '")
    )

    window = Window.partitionBy("language", "n")
    ranked = counts.withColumns(
        {
            "gain": greatest(
                log10(col("count") / F.sum("count").over(window)) - _UNSEEN_LOG10,
                lit(0.0),
            ),
            "rank": row_number().over(window.orderBy(desc("count"), "feature")),
        }
    )
    top_features = ranked.filter(
        col("rank") <= max_features // (max(len(lang_counts), 1) * (max_ngram + 1))
    )
    table = top_features.select("n", "feature", "language", "gain").toArrow()
    features = (
        _build_feature_index(table.filter(pc.field("n") == n))
        for n in range(max_ngram + 1)
    )
    return LanguageProfiles(tuple(name for name, _ in lang_counts), tuple(features))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language using only its full ``text``, adding or replacing ``lang_pred`` and ``score``.

    ``score`` is the predicted language's per-word likelihood, normalized across languages: near 1 for monolingual
    text and near 1/2 for an even mix of two. Ties resolve to the first language by name, even if no features match.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the profiles are empty.
    """
    labels = [*profiles.languages, UNDETERMINED]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (_build_char_tables(), [tuple(index) for index in profiles.features])
    )

    def predict(column: pa.Array) -> pa.Array:
        (fold_table, is_letter), features = broadcast_model.value
        codes, text_offsets = _case_fold(column, fold_table)
        starts, lengths = _word_spans(codes)
        _, first_idx, inverse = np.unique(
            _hash_code_point_spans(codes, starts, lengths),
            return_index=True,
            return_inverse=True,
        )
        gains = _score_with_backoff(
            codes,
            starts[first_idx],
            lengths[first_idx],
            [_FeatureIndex(*index) for index in features],
            len(labels),
        )
        word_offsets = np.searchsorted(starts, text_offsets)
        text_idx = parent_indices(word_offsets)
        gain_sums = np.stack(
            [np.bincount(text_idx, gain[inverse], len(column)) for gain in gains]
        )
        likelihoods = 10 ** (gain_sums / np.maximum(np.diff(word_offsets), 1))
        likelihoods[:-1] *= np.logical_or.reduceat(is_letter[codes], text_offsets[:-1])
        likelihoods[-1] = 0
        total = likelihoods.sum(axis=0)
        label_idx = np.where(total > 0, likelihoods.argmax(axis=0), len(labels) - 1)
        return to_struct_array(
            lang_pred=pa.array(labels).take(label_idx),
            score=likelihoods.max(axis=0) / np.maximum(total, 1),
        )

    # A batch's distinct words are scored against all languages at once, so use smaller batches for more languages.
    batch_bytes = min(1 << 20, (1 << 26) // len(labels))
    predict_udf = make_text_udf(
        predict, "struct<lang_pred: string, score: double>", batch_bytes
    )
    predictions = docs.withColumn("lang_pred", predict_udf("text"))
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang_pred"), "score": col("lang_pred.score")}
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a lowercase table and a letter mask, indexed by code point. Non-word characters map to a space."""
    characters = [chr(code) for code in range(_MAX_CODE_POINT + 1)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return (
        np.where(np.isin(categories, ["L", "M"]), lowercase, np.uint32(_SPACE)),
        categories == "L",
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _case_fold(
    column: pa.Array, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated case-folded code points and text offsets."""
    texts = [f" {text.decode(errors='replace')} " for text in to_byte_strings(column)]
    return fold_table.take(
        _code_points("".join(texts)), mode="clip"
    ), lengths_to_offsets(np.array([*map(len, texts)]))


def _word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(codes != _SPACE)) + 1
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def _hash_code_point_spans(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return hash_spans(
        codes.view(np.uint8), starts * codes.itemsize, lengths * codes.itemsize
    )


def _make_word_counter():
    fold_table, _ = _build_char_tables()

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 1 << 22):
            codes, text_offsets = _case_fold(batch["text"], fold_table)
            language = np.repeat(
                batch["id"].to_numpy(),
                np.diff(np.searchsorted(_word_spans(codes)[0], text_offsets)),
            )
            words = pc.ascii_split_whitespace(
                pa.array([codes.tobytes().decode("utf-32-le")])
            ).flatten()
            table = pa.table(
                {"language": language, "word": words.filter(pc.not_equal(words, ""))}
            )
            counts = table.group_by(["language", "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "count"}).to_batches()

    return count_words


def _build_feature_index(table: pa.Table) -> _FeatureIndex:
    lengths = pc.utf8_length(table["feature"]).to_numpy().astype(np.int64)
    hashes = _hash_code_point_spans(
        _code_points("".join(table["feature"].to_pylist())),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    order = np.argsort(hashes)
    starts, counts = runs(hashes[order])
    language = table["language"].to_numpy()[order]
    gain = table["gain"].to_numpy()[order]
    return _FeatureIndex(
        hashes[order][starts],
        lengths_to_offsets(counts),
        language.astype(np.int16),
        gain.astype(np.float32),
    )


def _score_with_backoff(
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    features: Sequence[_FeatureIndex],
    n_languages: int,
) -> np.ndarray:
    """Return a (language, word) matrix of log10 likelihood ratios relative to the unseen-feature baseline."""
    gains = np.zeros(n_languages * len(starts))
    unscored = np.arange(len(starts))
    for n in (_WHOLE_WORD, *range(len(features) - 1, 0, -1)):
        index = features[n]
        if not len(index.hashes):
            continue
        if n == _WHOLE_WORD:
            word_idx = unscored
            hashes = _hash_code_point_spans(codes, starts, lengths)
        else:
            ngram_counts = np.maximum(lengths[unscored] + 3 - n, 0)
            word_idx = np.repeat(unscored, ngram_counts)
            hashes = _hash_code_point_spans(
                codes,
                concat_ranges(starts[unscored] - 1, ngram_counts),
                np.full(len(word_idx), n),
            )
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        feature_idx = np.minimum(
            np.searchsorted(index.hashes, unique_hashes), len(index.hashes) - 1
        )[inverse]
        found = index.hashes[feature_idx] == hashes
        word_idx = word_idx[found]
        feature_idx = feature_idx[found]
        hits = np.bincount(word_idx, minlength=len(starts))
        entry_counts = index.offsets[feature_idx + 1] - index.offsets[feature_idx]
        entry_idx = concat_ranges(index.offsets[feature_idx], entry_counts)
        word_idx = np.repeat(word_idx, entry_counts)
        np.add.at(
            gains,
            index.language[entry_idx].astype(np.int64) * len(starts) + word_idx,
            index.gain[entry_idx] / hits[word_idx],
        )
        unscored = unscored[hits[unscored] == 0]
    return gains.reshape(n_languages, len(starts))

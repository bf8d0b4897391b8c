import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, random_text
from wakemap.llm.language import identify_languages, train_language_profiles
from wakemap.llm.queries import document_languages
from wakemap.llm.tables import read_documents

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with partially overlapping syllables.
LANGUAGES = {
    "aa": "ka lo mi su an".split(),
    "bb": "bré öl ter an su".split(),
    "cc": "zha qui ñu lo 語".split(),
}


def features(word: str, n: int) -> list[str]:
    ngrams = (f" {word} "[start : start + n] for start in range(len(word) + 3 - n))
    return [ngram for ngram in ngrams if ngram != " "] if n else [word]


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


@pytest.fixture(scope="module")
def training():
    rng = random.Random(8)
    rows = [
        (n, random_text(rng, 20, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 10)
    ]
    return [
        *rows,
        rows[0],
        (100, None, "aa"),
        (101, "", "bb"),
        (None, "Zha, 12 qui!", "cc"),
        (102, "ka ka ka", None),
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return train_language_profiles(documents(spark, training, SCHEMA))


def test_scores_match_per_word_backoff_reference(spark, training, profiles):
    counts = {(lang, n): Counter() for lang in LANGUAGES for n in range(6)}
    for _, text, lang in training:
        for n in range(6) if lang else ():
            counts[lang, n].update(
                feature
                for word in tokenize_words(text or "")
                for feature in features(word, n)
            )

    def score_word(word: str, lang: str) -> float:
        for n in (0, 5, 4, 3, 2, 1):
            lang_counts = counts[lang, n]
            if known_features := [
                f
                for f in features(word, n)
                if any(f in counts[other, n] for other in LANGUAGES)
            ]:
                return sum(
                    (
                        math.log10(lang_counts[f] / lang_counts.total())
                        if f in lang_counts
                        else -7
                    )
                    for f in known_features
                ) / len(known_features)
        return -7

    rng = random.Random(9)
    mixed_syllables = [
        syllable for syllables in LANGUAGES.values() for syllable in syllables
    ] + ["x", "Ö", "-", "7"]
    rows = [
        (n, "w " + random_text(rng, rng.randint(1, 6), mixed_syllables), "zz")
        for n in range(200)
    ]
    for row in identify_languages(documents(spark, rows, SCHEMA), profiles).collect():
        words = tokenize_words(row.text)
        likelihood = {
            lang: 10 ** (sum(score_word(word, lang) for word in words) / len(words))
            for lang in LANGUAGES
        }
        assert row.score == pytest.approx(
            max(likelihood.values()) / sum(likelihood.values()), rel=1e-5
        )
        assert likelihood[row.lang_pred] == pytest.approx(
            max(likelihood.values()), rel=1e-5
        )


def test_handles_edge_case_texts(spark, profiles):
    rng = random.Random(0)
    long_text = f"{random_text(rng, 100_000, LANGUAGES['aa'])} {random_text(rng, 200_000, LANGUAGES['cc'])}"
    texts = [
        None,
        "",
        "12 ?! \n",
        "\N{COMBINING ACUTE ACCENT}",
        "ΩΩΩ",
        "BRÉÖL",
        "bré" * 50_000,
        long_text,
    ]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), profiles).collect()
    )
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["aa", "bb", "bb", "cc"]
    assert [row.score for row in rows[:5]] == [0, 0, 0, 0, pytest.approx(1 / 3)]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_model_respects_max_features_and_empty_model_predicts_undetermined(
    spark, training
):
    small_model = train_language_profiles(
        documents(spark, training, SCHEMA), sample_per_language=5, max_features=90
    )
    assert 0 < sum(len(table.gain) for table in small_model.features) <= 90
    (row,) = identify_languages(
        documents(spark, [(1, "ka")]),
        train_language_profiles(documents(spark, [], SCHEMA)),
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark, sample_folder):
    predictions_df = document_languages(spark, sample_folder).join(
        read_documents(spark, sample_folder), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )

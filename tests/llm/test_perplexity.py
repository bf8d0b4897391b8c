import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, with_edge_case_rows
from tests.llm.relays import enforce_relay_fan_in
from wakemap.llm.blocks import BlockConfig
from wakemap.llm.perplexity import PitmanYor, score_documents
from wakemap.llm.seating import MAX_EXACT_CUSTOMERS, log_stirling, sample_table_counts

END = b""
VOCABULARY = [f"w{word_id}" for word_id in range(60)]
HELD_OUT = 10_000


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def extract_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    return list(zip([END, *tokenize_text(text)], tokenize_text(text)))


class ChineseRestaurantSampler:
    """Reference Gibbs sampler for the Chinese restaurant process, resampling one customer at a time."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.dice = rng
        self.sizes, self.customers, self.tables = {}, 0, 0

    def new_table(self, token):
        base_prob = (
            self.parent.chance(token) if self.parent else 1 / (len(VOCABULARY) + 2)
        )
        return (self.strength + self.discount * self.tables) * base_prob

    def chance(self, token):
        sizes = self.sizes.get(token, [])
        return (sum(sizes) - self.discount * len(sizes) + self.new_table(token)) / (
            self.strength + self.customers
        )

    def seat(self, token):
        sizes = self.sizes.setdefault(token, [])
        weights = [*(size - self.discount for size in sizes), self.new_table(token)]
        (table,) = self.dice.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.tables += 1
            if self.parent:
                self.parent.seat(token)
        sizes[table] += 1
        self.customers += 1

    def unseat(self, token):
        sizes = self.sizes[token]
        (table,) = self.dice.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables -= 1
            if self.parent:
                self.parent.unseat(token)


@pytest.fixture(scope="module")
def texts():
    """Return Markov chain training texts, plus held-out samples and edge cases with IDs starting at 10,000."""
    rng = random.Random(4)
    successors = {word: rng.sample(VOCABULARY, 3) for word in VOCABULARY}

    def generate_text(steps: int) -> str:
        tokens = [rng.choice(VOCABULARY)]
        for _ in range(steps):
            tokens.append(
                rng.choice(successors[tokens[-1]] if rng.random() < 0.7 else VOCABULARY)
            )
        return " ".join(tokens)

    held_out_texts = [
        *(generate_text(40) for _ in range(30)),
        None,
        "",
        "W1\tw2\x0b\x0cÉ é\xa0w3\r\n",
        generate_text(30_000),
    ]
    return {
        **{doc_id: generate_text(30) for doc_id in range(100)},
        100: None,
        **dict(enumerate(held_out_texts, HELD_OUT)),
    }


@pytest.fixture(scope="module")
def scores(spark, texts):
    docs = documents(spark, with_edge_case_rows(texts))
    rows = score_documents(
        docs, col("doc_id") >= HELD_OUT, blocking=BlockConfig(30_000)
    ).collect()
    assert len(rows) == len(texts)
    return {row.doc_id: row for row in rows}


def test_counts_and_base_scores_match_training_unigrams(texts, scores):
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id < HELD_OUT
        for token in tokenize_text(text)
    )
    for doc_id, text in texts.items():
        row, tokens = scores[doc_id], tokenize_text(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row[1:5] == (
            doc_id >= HELD_OUT,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert (row.base_score, row.perplexity) == pytest.approx(
            (base_score, 10 ** (-row.score / len(tokens)))
        )


def test_held_out_scores_beat_unigram_baseline_and_match_reference_sampler(
    texts, scores
):
    model, rng = PitmanYor(), random.Random(5)
    parent = ChineseRestaurantSampler(
        model.parent_discount, model.parent_strength, None, rng
    )
    samplers = {
        word: ChineseRestaurantSampler(model.discount, model.strength, parent, rng)
        for word in tokenize_text(" ".join(VOCABULARY))
    }
    training_bigrams = [
        bigram
        for doc_id, text in texts.items()
        if doc_id < HELD_OUT
        for bigram in extract_bigrams(text)
    ]
    for context, token in training_bigrams:
        samplers[context].seat(token)
    eval_ids = range(HELD_OUT, HELD_OUT + 30)
    probs = dict.fromkeys(
        (bigram for doc_id in eval_ids for bigram in extract_bigrams(texts[doc_id])),
        0.0,
    )
    for sweep in range(30):
        for context, token in training_bigrams:
            samplers[context].unseat(token)
            samplers[context].seat(token)
        for context, token in probs if sweep >= 20 else ():
            probs[context, token] += samplers[context].chance(token) / 10
    for doc_id in eval_ids:
        expected = sum(
            math.log10(probs[bigram]) for bigram in extract_bigrams(texts[doc_id])
        )
        assert scores[doc_id].score == pytest.approx(expected, rel=0.02)
    assert (
        sum(scores[doc_id].score - scores[doc_id].base_score for doc_id in eval_ids) > 0
    )


def test_token_probabilities_sum_to_one(spark):
    """With ``a`` as the only training word, a few probe texts determine every transition probability."""
    probes = ["", "?", "a", "? ?", "a a", "a ?", "? a"]
    rows = [(-1, "a a a a"), (-2, "a"), (-3, ""), (-4, "a a"), *enumerate(probes)]
    scored_rows = score_documents(
        documents(spark, rows), col("doc_id") >= 0, PitmanYor(burn_in=1, samples=2)
    ).collect()
    probs = {probes[row.doc_id]: 10**row.score for row in scored_rows if row.held_out}
    # Rescaled by the end-token probabilities, the transitions' geometric series still gives the total over all texts.
    transitions = np.array(
        [
            [probs[f"{context} {word}"] / probs[context] for word in "a?"]
            for context in "a?"
        ]
    )
    assert probs[""] + (
        [probs["a"], probs["?"]] @ np.linalg.inv(np.eye(2) - transitions)
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "customers", [2, 7, MAX_EXACT_CUSTOMERS, 2 * MAX_EXACT_CUSTOMERS]
)
@pytest.mark.parametrize("pull", [0.01, 3.0, 200.0, 1e4])
def test_sampled_table_counts_follow_stirling_weights(customers, pull):
    tables = np.arange(customers + 1)
    weights = log_stirling(customers, 0.8)[customers] + tables * math.log(pull)
    weights = np.exp(weights - np.logaddexp.reduce(weights))
    mean = weights @ tables
    samples = sample_table_counts(
        np.full(4000, customers),
        np.full(4000, math.log(pull)),
        0.8,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(weights @ (tables - mean) ** 2), rel=0.1, abs=0.03
    )


def test_stirling_numbers_equal_total_seating_arrangement_weights():
    assert np.exp(log_stirling(3, 0.5)[3]) == pytest.approx([0, 0.5 * 1.5, 3 * 0.5, 1])


def test_handles_empty_corpus_and_empty_training_set(spark):
    assert score_documents(documents(spark, [])).collect() == []
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), lit(True), PitmanYor(burn_in=0, samples=1)
    ).collect()
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_relayed_scores_match_direct_scores_when_block_count_exceeds_fan_out(
    spark, monkeypatch
):
    rng = random.Random(11)
    model = PitmanYor(burn_in=0, samples=1)
    docs = documents(
        spark,
        [(doc_id, " ".join(rng.choices(VOCABULARY, k=90))) for doc_id in range(200)],
    )
    expected = score_documents(docs, model=model, blocking=BlockConfig(2000)).collect()
    enforce_relay_fan_in(monkeypatch, 7)
    assert sorted(
        score_documents(
            docs, model=model, blocking=BlockConfig(2000, fan_out=9)
        ).collect()
    ) == sorted(expected)

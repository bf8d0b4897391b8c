import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    random_text,
    shingle_list,
    with_edge_case_rows,
)
from wakemap.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from wakemap.llm.probminhash import (
    probability_jaccard,
    shingle_bags,
    signatures,
    similarity_bound,
)
from wakemap.llm.texts import Texts


def brute_force_probability_jaccard(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(p / a, q / b) for (p, q), m in count_pairs.items())
        for (a, b), n in count_pairs.items()
        if a and b
    )


def make_pair_with_repeats(seed: int) -> list[str]:
    rng = random.Random(seed)
    lines = [random_text(rng, 12) for _ in range(5)]
    return [" ".join(rng.choices(lines, k=rng.randint(4, 12))) for _ in range(2)]


@pytest.mark.parametrize("seed", range(6))
def test_signatures_approximate_exact_similarity(seed):
    pair = make_pair_with_repeats(seed)
    x, y = (Counter(shingle_list(text)) for text in pair)
    shared_weights = [
        np.array([bag[shingle] / bag.total() for shingle in x & y]) for bag in (x, y)
    ]
    pair_signatures = signatures(shingle_bags(Texts.of(pa.array(pair)), 5), 8192)
    assert probability_jaccard(*shared_weights) == pytest.approx(
        brute_force_probability_jaccard(x, y)
    )
    assert (
        brute_force_probability_jaccard(x, y)
        <= similarity_bound(*map(np.sum, shared_weights)) + 1e-12
    )
    assert (pair_signatures[0] == pair_signatures[1]).mean() == pytest.approx(
        brute_force_probability_jaccard(x, y), abs=0.025
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [*make_pair_with_repeats(0), "", None, "one"]
    batch_signatures = signatures(shingle_bags(Texts.of(pa.array(texts)), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert (
            signatures(shingle_bags(Texts.of(pa.array([text], pa.string())), 5), 64)[0]
            == signature
        ).all()


def test_classes_match_connected_components_of_pairs_meeting_threshold(spark):
    rng = random.Random(2)
    article = random_text(rng, 120)
    boilerplate = random_text(rng, 80)
    edit_chain = [random_text(rng, 150)]
    long_text = random_text(rng, 20_000)
    for _ in range(14):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    corpus = [
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two others",
        long_text,
        replace_random_words(rng, long_text, 100),
        *edit_chain,
    ]
    corpus += [replace_random_words(rng, article, rng.randint(0, 5)) for _ in range(70)]
    corpus += [
        f"{boilerplate} {random_text(rng, rng.randint(3, 50))}" for _ in range(40)
    ]
    corpus += [text for seed in range(10) for text in make_pair_with_repeats(seed)] + [
        random_text(rng, 50) for _ in range(20)
    ]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus))
    bags = {doc_id: Counter(shingle_list(text)) for doc_id, text in texts.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(texts, 2)
        if not bags[a].keys().isdisjoint(bags[b].keys())
    )
    expected = brute_force_components(
        texts,
        [
            (a, b)
            for a, b in candidate_pairs
            if brute_force_probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
        ],
    )

    rows = near_duplicate_classes(
        documents(spark, with_edge_case_rows(texts)), tile_bytes=30_000
    ).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id: row.class_id for row in rows} == expected
    )
    assert {row.doc_id for row in rows if row.kept} == set(expected.values())


def test_deduplication_keeps_smallest_id_per_class_and_preserves_columns(spark):
    docs = documents(
        spark, [(3, "a b c"), (2, "A b c"), (2, "A b c"), (5, "d"), (None, "e")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text", "class_id").collect()) == [
        (2, "A b c", "extra"),
        (5, "d", "extra"),
    ]


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []

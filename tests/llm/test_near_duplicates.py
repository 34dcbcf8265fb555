import random

import numpy as np
import pytest

from offerlens.llm import texts
from offerlens.llm.components import connected_components
from offerlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from offerlens.llm.set_sketch import JointLikelihood, compute_sketches
from offerlens.session import create_report_df
from tests.llm.brute_force import duplicate_groups, find_connected_components
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, simulate_executor_loss


def sketches(*sets):
    return compute_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 200
    )


def random_elements(shape):
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def test_sketches_merge_by_maximum_regardless_of_batch_contents():
    elements = random_elements(3_000)
    first, second, empty = sketches(elements[:7], elements[2:], elements[:0])
    assert (np.maximum(first, second) == sketches(elements)[0]).all()
    assert not empty.any()


@pytest.mark.parametrize(
    ("first_end", "second_start"), [(90, 10), (100, 20), (75, 25), (100, 0)]
)
def test_likelihood_estimate_is_close_to_true_jaccard(first_end, second_start):
    unions = random_elements((300, 100))
    true_jaccard = (first_end - second_start) / 100
    first = sketches(*unions[:, :first_end])
    second = sketches(*unions[:, second_start:])
    sizes = np.full(300, first_end), np.full(300, 100 - second_start)
    likelihood = JointLikelihood(first, second, *sizes)
    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert likelihood.estimate().std() < 0.045
    assert (likelihood.may_reach(0.8) == (true_jaccard >= 0.8)).all()


def test_connected_components_on_path_and_star_graphs(spark, either_size):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, -901),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_report_df(spark, edges, "node long, other long")
    )
    assert to_multiset(actual) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def make_near_duplicate_corpus():
    """Build exact duplicates, a dense cluster, an edit chain, a shared prefix and borderline pairs."""
    rng = random.Random(0)

    def random_words(count):
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    def mutate(words, count):
        positions = rng.sample(range(len(words)), count)
        return [
            random_words(1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    base_doc = random_words(120)
    edit_chain = [random_words(80)]
    prefix = random_words(90)
    cluster = [mutate(base_doc, rng.randint(1, 6)) for _ in range(120)]
    cluster_variants = [mutate(words, 2) for words in cluster[:40]]
    for _ in range(30):
        edit_chain.append(mutate(edit_chain[-1], 2))
    prefixed_docs = [prefix + random_words(rng.randint(5, 60)) for _ in range(100)]
    borderline = [
        words[:end] for words in map(random_words, [103] * 20) for end in (103, 83, 66)
    ]
    corpus = [
        *cluster,
        *cluster_variants,
        *edit_chain,
        *prefixed_docs,
        *borderline,
        *[random_words(30)] * 150,
    ]
    rng.shuffle(corpus)
    return list(enumerate(map(" ".join, corpus)))


@pytest.mark.parametrize("crowded", [False, True])
def test_groups_match_brute_force_pairwise_comparison(
    spark, request, monkeypatch, crowded
):
    rows = make_near_duplicate_corpus()
    config = SimilarityConfig(words=4)
    if crowded:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(texts, "MAX_BROADCAST_IDS", 0)
        config = SimilarityConfig(words=4, block_weight=12_000)
    groups = find_near_duplicate_groups(documents(spark, rows), config)
    simulate_executor_loss(spark)
    assert to_multiset(groups) == to_multiset(duplicate_groups(rows, 4))


def test_normalizes_only_ascii_case_and_whitespace(spark):
    variants = [
        "É b",
        "é b",
        "É\tB\n",
        "É b",
        "b É",
        "a a a a",
        "a a a a a a",
        "a a a",
        "",
        " ",
    ]
    rows = list(enumerate(variants))
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(words=4)
    )
    assert to_multiset(groups) == to_multiset(duplicate_groups(rows, 4))


def test_edge_case_rows_are_grouped_and_deduplicated(odd_docs):
    groups = find_near_duplicate_groups(odd_docs).select(
        "doc_id", "component_id", "kept"
    )
    assert to_multiset(groups) == to_multiset(
        [*((r[0], r[0], True) for r in EDGE_CASE_ROWS[:-1]), (2**62, -8, False)]
    )
    expected = {row for row in odd_docs.collect() if row.doc_id != 2**62}
    assert to_multiset(drop_near_duplicates(odd_docs)) == to_multiset(expected)


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_drops_duplicates_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(texts, "MAX_BROADCAST_IDS", 0)
    expected_rows = [(1, "a b"), (3, "c"), (4, "d"), (None, "a b")]
    docs = documents(spark, [*expected_rows, (2, "A B"), (3, "c")])
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        documents(spark, expected_rows)
    )

from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.llm.mixing import allocate_source_targets, mix_sources
from offerlens.llm.queries import rotating_weights
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import to_multiset, session_settings

WEIGHTS = {"hot": 1, "small": 5, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 500 THEN 'hot' WHEN id < 520 THEN 'small' WHEN id < 540 THEN 'off' END"
    return spark.range(700).selectExpr(
        "id doc_id", f"{source_expr} source", "id * 7 % 50 n"
    )


def test_weights_rotate_by_code_point_with_null_last():
    weights = rotating_weights([None, "b", "é", "B", ""])
    assert weights == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 3)), max_size=8),
    st.integers(0, 500),
)
def test_targets_match_iterative_redistribution(sources, budget):
    limits, weights = (
        {str(i): source[k] for i, source in enumerate(sources)} for k in (0, 1)
    )
    capped = {}
    for _ in range(len(sources) + 1):
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            s: remaining_budget * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        capped |= {
            source: limits[source]
            for source in uncapped
            if shares[source] > limits[source]
        }
    assert allocate_source_targets(limits, weights, budget) == pytest.approx(
        shares | capped
    )


def test_mix_matches_single_queue_sorted_by_finish_time(docs):
    mix = mix_sources(docs, WEIGHTS, budget=12_000, size=F.col("n"))
    targets = {row.source: row.target for row in mix.sources.collect()}
    epochs_df = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    shuffled = epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(0), "epoch", "doc_id", "n")
    ).collect()
    token_counts, queue = Counter(), []
    for doc_id, source, size, epoch in shuffled:
        token_counts[source] += size
        if size and targets[source]:
            queue.append(
                (
                    token_counts[source] / targets[source],
                    source or "",
                    doc_id,
                    epoch,
                    size,
                )
            )
    queue.sort()
    end_offsets = accumulate(size for *_, size in queue)
    expected = [
        (*draw[2:4], end - draw[4])
        for draw, end in zip(queue, end_offsets)
        if end <= 12_000
    ]
    assert to_multiset(mix.draws.select("doc_id", "epoch", "position")) == to_multiset(
        expected
    )


def test_source_totals_approximate_targets_regardless_of_partitioning(spark, docs):
    report = mix_sources(docs, WEIGHTS, size=F.col("n")).report().collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_report = mix_sources(
            docs.repartition(5), WEIGHTS, size=F.col("n")
        ).report()
        assert to_multiset(repartitioned_report) == to_multiset(report)
    sampled_tokens = Counter()
    for row in report:
        sampled_tokens[row.source, row.target] += row.taken
        assert row.taken in {"small": [3 * row.size], "off": [0]}.get(
            row.source, [epochs * row.size for epochs in range(4)]
        )
    assert all(
        abs(total - target) < 50 for (_, target), total in sampled_tokens.items()
    )


def test_edge_case_rows_are_reported_and_sampled_in_full(odd_docs):
    mix = mix_sources(odd_docs, rotating_weights, budget=10**9, max_epochs=2)
    sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS]
    expected = [(doc_id, size, 2 * size) for doc_id, size in sizes]
    assert to_multiset(mix.report().select("doc_id", "size", "taken")) == to_multiset(
        expected
    )
    non_empty_rows = [row for row in odd_docs.collect() if split_words(row.text)]
    assert to_multiset(mix.documents(odd_docs)) == to_multiset(2 * non_empty_rows)


def test_empty_input_returns_empty_mix(no_docs):
    mix = mix_sources(no_docs, WEIGHTS)
    assert mix.report().isEmpty()
    assert mix.documents(no_docs).isEmpty()

from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset

COSTS = {4: 6.0, 8: 10.0, 16: 19.0}


def test_best_fit_matches_hand_computed_example():
    # The 9 opens a bin of capacity 16 and the 7 fills it. Three 5s cost less in one bin of 16 than
    # in three bins of 8. The last 5 opens another bin of 16, which gets the 2 and shrinks to 8.
    bins, offsets, lengths = pack_best_fit([9, 7, 5, 5, 5, 5, 2, 1], COSTS)
    assert bins.tolist() == [0, 0, 1, 1, 1, 2, 2, 1]
    assert offsets.tolist() == [0, 9, 0, 5, 10, 0, 5, 15]
    assert lengths.tolist() == [16, 16, 8]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_linear_scan(sizes):
    free_space = []
    loads = defaultdict(int)
    expected = []
    for size in sizes:
        if all(free < size for free in free_space):
            free_space.append(
                min((COSTS[c] / (c // size), c) for c in COSTS if c >= size)[1]
            )
        _, best_bin = min(
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        )
        free_space[best_bin] -= size
        loads[best_bin] += size
        expected.append(best_bin)
    bins, _, lengths = pack_best_fit(sizes, COSTS)
    assert bins.tolist() == expected
    assert lengths.tolist() == [
        min(c for c in COSTS if c >= load) for load in loads.values()
    ]


def assert_valid_packing(rows, expected_sizes):
    """Assert that pieces cover each document and are contiguous per sequence; return the fill ratio."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in rows:
        by_document[row.doc_id, row.copy].append((row.start, row.n_tokens))
        if row.n_tokens:
            by_sequence[row.sequence_id, row.capacity].append(
                (row.offset, row.n_tokens)
            )
    totals = {}
    for key, pieces in [*by_document.items(), *by_sequence.items()]:
        starts, lengths = zip(*sorted(pieces))
        *expected_starts, totals[key] = accumulate(lengths, initial=0)
        assert list(starts) == expected_starts
    assert (
        to_multiset(
            (key[0], sum(n for _, n in pieces)) for key, pieces in by_document.items()
        )
        == expected_sizes
    )
    assert all(totals[key] <= key[1] for key in by_sequence)
    assert len(by_sequence) == len({sequence_id for sequence_id, _ in by_sequence})
    return sum(totals[key] for key in by_sequence) / sum(
        capacity for _, capacity in by_sequence
    )


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "id doc_id", "1 + pmod(hash(id), 70) * (id % 90) n"
    )
    packed = [
        pack_documents(df, F.col("n"), shard_pieces=800)
        for df in (docs, docs.repartition(3))
    ]
    assert to_multiset(packed[0]) == to_multiset(packed[1])
    assert assert_valid_packing(packed[0].collect(), to_multiset(docs)) > 0.99


def test_packs_all_edge_case_rows(odd_docs):
    rows = pack_documents(odd_docs).collect()
    assert_valid_packing(
        rows, to_multiset((row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS)
    )
    assert {row.doc_id for row in rows if row.sequence_id is None} == {1, 2, 3}


def test_assembled_sequences_contain_document_tokens(spark):
    docs = documents(spark, [(1, "a b c d e f"), (None, "x"), (3, None)])
    sequences = assemble_sequences(
        pack_documents(docs, capacities=[3, 4]), docs
    ).collect()
    assert sorted(row[1:] for row in sequences) == [
        (3, ["e", "f", "x"], [0, 2]),
        (4, ["a", "b", "c", "d"], [0]),
    ]


def test_empty_input_returns_no_pieces_and_empty_capacities_raise(no_docs):
    assert pack_documents(no_docs).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_documents(no_docs, capacities=[])

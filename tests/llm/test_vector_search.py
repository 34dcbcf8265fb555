import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from offerlens.llm.vector_search import (
    ApproximationFile,
    VectorIndex,
    to_fixed_point,
    search_block,
    find_top_inner_products,
)
from offerlens.session import create_report_df
from tests.llm.brute_force import top_k_by_dot_product
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset

COMPONENTS = st.integers(-3, 3) | st.integers(-(10**9), 10**9)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_report_df(spark, rows, "vec_id long, vector array<long>")
    )


@settings(max_examples=200)
@given(
    st.lists(st.tuples(*[COMPONENTS] * 3), min_size=1, max_size=30), st.integers(1, 8)
)
def test_bounds_hold_and_block_search_is_exact(rows, bits):
    matrix, ids = np.array(rows), np.arange(len(rows))
    approximations = ApproximationFile.of(matrix, bits)
    lower_bounds, upper_bounds = approximations.bounds(matrix)
    assert (
        (lower_bounds <= matrix @ matrix.T) & (matrix @ matrix.T <= upper_bounds)
    ).all()
    actual, _ = search_block(ids, matrix, ids, matrix, approximations, 3)
    expected = top_k_by_dot_product(enumerate(rows), list(enumerate(rows)), 3)
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_block_search_prunes_most_exact_vector_reads():
    matrix = np.random.default_rng(0).integers(-99, 99, (4_000, 32))
    ids = np.arange(4_000)
    _, read_count = search_block(
        ids[:50], matrix[:50], ids, matrix, ApproximationFile.of(matrix, 6), 5
    )
    assert read_count < 0.01 * 50 * 4_000


def test_multi_block_search_with_ties_matches_brute_force(spark, either_size):
    matrix = np.random.default_rng(1).integers(-4, 5, (300, 6))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    actual_df = find_top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, block_rows=64
    )
    assert to_multiset(actual_df) == to_multiset(
        top_k_by_dot_product(rows[::2], rows, 5)
    )


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, 5, 7]), (4, [-1, 5, 7])]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    )
    assert to_multiset(
        find_top_inner_products(vectors_df, vectors_df, 9)
    ) == to_multiset(top_k_by_dot_product(valid_rows[:4], valid_rows, 9))
    assert find_top_inner_products(vectors_df, vectors_df.limit(0), 1).isEmpty()
    assert find_top_inner_products(vectors_df.limit(0), vectors_df, 1).isEmpty()


def test_fixed_point_rounds_down_and_returns_null_for_null_or_non_finite_values(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = create_report_df(spark, [(vector,) for vector in vectors], "x array<float>")
    actual = [row[0] for row in df.select(to_fixed_point(F.col("x"), 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None]


def test_reloaded_index_returns_exact_results(spark, tmp_path):
    rows = [
        (1, [127, -128]),
        (2, [128, 0, 7]),
        (3, [-129, 40_000]),
        (4, [2**40]),
        (5, [0, 0]),
    ]
    VectorIndex.build(make_vectors_df(spark, rows), block_rows=1).blocks.write.parquet(
        f"{tmp_path}/index"
    )
    index = VectorIndex(spark.read.parquet(f"{tmp_path}/index"))
    query_rows = [(1, [127, 127]), (9, [-100, 3, 100, 100])]
    assert to_multiset(
        index.search(make_vectors_df(spark, query_rows), 4)
    ) == to_multiset(top_k_by_dot_product(query_rows, rows, 4))
    with pytest.raises(PythonException, match="too large"):
        index.search(make_vectors_df(spark, [(9, [2**40])]), 1).collect()


def test_duplicate_rows_are_distributed_across_blocks(spark):
    duplicates_df = spark.range(0, 640, 1, 16).selectExpr(
        "7L AS vec_id", "array(1L, 2L) AS vector"
    )
    assert VectorIndex.build(duplicates_df, block_rows=40).blocks.count() > 4

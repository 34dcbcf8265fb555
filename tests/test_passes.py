"""Tests that compare the aggregates of a shared training pass with dense matrix products."""

from dataclasses import replace

import numpy as np
import pytest

from offerlens.models import logistic, newton, passes


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 12_000, 1, 2).selectExpr(
        "int(id % 7 < 3) label",
        "int(id % 5) fold",
        "array(sin(id), double(id % 11)) `values`",
        "array(2 + id % 2, 4 + id % 3) active",
    )


def test_pack_chunks_groups_rows_with_identical_active_leaves(rows):
    chunks = [
        passes.Chunk.unpack(packed)
        for packed in passes.pack_chunks(rows).toArrow()["chunk"]
    ]
    assert sum(len(chunk.sign) for chunk in chunks) == 12_000
    assert max(chunk.active.shape[1] for chunk in chunks) <= 6


def test_grouped_sums_match_per_row_sums(rows):
    label, fold, values, active = map(np.array, zip(*rows.collect()))
    x = np.column_stack(
        [np.ones(len(label)), values, np.eye(7)[active].sum(axis=1)[:, 2:]]
    )
    points = np.random.default_rng(0).normal(size=(3, 8))
    fits = [
        passes.FitState(1.0, point, held_out)
        for point, held_out in zip(points, [-1, 0, 4])
    ]
    method = replace(
        newton.make_pass_method(8), finish=lambda strength, point, sums: sums
    )
    for fit, sums in zip(
        fits, passes.run_pass(passes.pack_chunks(rows), fits, points, method)
    ):
        margin = x @ fit.coefficients
        train_mask = fold != fit.held_out_fold
        probability = 1 / (1 + np.exp(-margin))
        loss = np.logaddexp(0, margin) - label * margin
        gradient = (train_mask * (probability - label)) @ x
        hessian = (x.T * train_mask * probability * (1 - probability)) @ x
        expected = [
            loss @ train_mask,
            loss @ ~train_mask,
            *gradient,
            *hessian[np.tri(8, dtype=bool)],
        ]
        assert sums == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_single_partition_input_is_repartitioned_across_cores(spark, rows):
    repartitioned_df = logistic._resize_partitions(rows.coalesce(1), most=4)
    assert repartitioned_df.rdd.getNumPartitions() == min(
        4, spark.sparkContext.defaultParallelism
    )
    assert repartitioned_df.count() == 12_000


def test_pack_chunks_compresses_repeated_feature_values(rows):
    low_cardinality_df = rows.selectExpr(
        "label", "fold", "array_repeat(sin(`values`[1]), 15) `values`", "active"
    )
    assert passes.pack_chunks(low_cardinality_df).toArrow().nbytes < 12_000 * 15 * 8 / 4

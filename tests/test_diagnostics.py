import math

import pytest
from pyspark.sql import functions as F

from offerlens.models.diagnostics import (
    bootstrap_entropy_intervals,
    compute_feature_ablation,
    compute_population_stability_index,
)
from offerlens.models.evaluation import with_prediction
from offerlens.queries import models
from offerlens.session import create_report_df
from tests.support import entropy_ratio


class SignalColumnModel:
    def score(self, df):
        return with_prediction(df, F.col("signal"))


def test_bootstrap_interval_narrows_with_more_persons_but_not_more_receipts(spark):
    def make_group_rows(name, num_persons, receipts_per_person):
        return [
            (name, str(i), i % 2, 0.2 + 0.1 * (i % 7)) for i in range(num_persons)
        ] * receipts_per_person

    rows = (
        make_group_rows("few", 42, 1)
        + make_group_rows("busy", 42, 20)
        + make_group_rows("many", 840, 1)
        + make_group_rows("one", 1, 2)
    )
    scored_df = create_report_df(
        spark, rows, "name string, person string, label int, probability double"
    )
    intervals = {
        row.name: row
        for row in bootstrap_entropy_intervals(scored_df, ["name"]).collect()
    }
    few_persons, many_receipts, many_persons = (
        intervals[name] for name in ("few", "busy", "many")
    )
    assert few_persons.ne == pytest.approx(
        entropy_ratio(scored_df.filter("name = 'few'").collect())
    )
    assert few_persons.ne_low < few_persons.ne < few_persons.ne_high
    assert many_receipts[1:] == pytest.approx(few_persons[1:])
    assert (
        3
        < (few_persons.ne_high - few_persons.ne_low)
        / (many_persons.ne_high - many_persons.ne_low)
        < 6
    )
    assert intervals["one"][1:] == (1, None, None, None)


def test_ablation_increases_entropy_only_for_features_the_model_uses(spark):
    df = create_report_df(
        spark, [(1, 0.8, 3), (0, 0.2, 4)], "label int, signal double, noise int"
    )
    ablation_df = compute_feature_ablation(
        SignalColumnModel(), df, {"signal": 0.5, "noise": None}
    )
    ne_increases = {row.feature: row.ne_increase for row in ablation_df.collect()}
    assert ne_increases == pytest.approx({"signal": 1 + math.log2(0.8), "noise": 0})
    assert compute_feature_ablation(
        SignalColumnModel(), df.limit(0), {"signal": None}
    ).isEmpty()


def test_population_stability_index_matches_hand_computed_values(spark):
    rows = [(True, 0, 5, None), (True, 1, 5, None), (False, 0, 5, None)]
    rows += [(False, 1, 5, None)] * 3
    df = create_report_df(
        spark, rows, "early boolean, moved int, constant int, absent double"
    )
    actual = compute_population_stability_index(
        df, ["moved", "constant", "absent"], F.col("early")
    ).collect()
    assert {(row.earlier_rows, row.later_rows) for row in actual} == {(2, 4)}
    expected = {"moved": math.log(3) / 4, "constant": 0, "absent": 0}
    assert {row.feature: row.psi for row in actual} == pytest.approx(expected)
    assert (
        compute_population_stability_index(df, ["moved"], F.lit(False)).first().psi
        is None
    )


def test_reports_cover_all_models_and_features(spark, small_dir):
    drift_rows = models.feature_drift(spark, small_dir).collect()
    ablation_rows = models.feature_outage_costs(spark, small_dir).collect()
    assert len(drift_rows) == 15 and all(row.psi >= 0 for row in drift_rows)
    assert {row.feature for row in ablation_rows} == {row.feature for row in drift_rows}
    assert max(row.ne_increase for row in ablation_rows) > 0
    intervals = models.model_entropy_intervals(spark, small_dir).collect()
    assert {row.model for row in intervals} == {"lr", "gbdt", "hybrid"}
    assert all(row.ne_low < row.ne < row.ne_high for row in intervals)

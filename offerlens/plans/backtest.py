"""Walk-forward backtest: retrain the hybrid model on past data and evaluate it on the next period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.labels import view_time
from offerlens.features.model_table import (
    NON_FEATURE_COLUMNS,
    FeatureMode,
    FeaturePreprocessor,
)
from offerlens.features.point_in_time import join_point_in_time_features
from offerlens.functions.numeric import flag, floor_divide
from offerlens.models.baselines import OfferRateModel
from offerlens.models.dataset import Dataset
from offerlens.models.evaluation import compute_normalized_entropy, score_models
from offerlens.models.trees import fits_at_once
from offerlens.plans.experiment import FULL_BUDGET, TrainingBudget, train_hybrid
from offerlens.session import create_report_df, run_jobs_concurrently, run_together
from offerlens.sources.scratch import materialize

TWO_WEEKS_HOURS = 336

_REPORT_SCHEMA = (
    "period_start bigint, history_rows bigint, history_viewed bigint, row_count bigint,"
    " viewed bigint, baseline_ne double, ne double"
)


def backtest_hybrid(
    campaign: CampaignPipeline,
    period_hours: int = TWO_WEEKS_HOURS,
    budget: TrainingBudget = FULL_BUDGET,
    concurrent_periods: int = 4,
) -> DataFrame:
    """Return the normalized entropy per period of the hybrid and the offer view rate baseline.

    Both are trained on all earlier receipts, labelled as viewed only if the view also preceded the
    period. Periods with no receipts, or whose history lacks either label class, are skipped.
    """
    if campaign.mode != FeatureMode.POINT_IN_TIME or period_hours < 1:
        raise ValueError(
            "A backtest needs point-in-time features and a period of an hour or more"
        )
    spark = campaign.warehouse.spark
    received_time = F.col("received_time")
    receipts_df = campaign.receipts.filter(received_time.isNotNull()).withColumn(
        "view_time", view_time()
    )
    passthrough_cols = (*NON_FEATURE_COLUMNS, "view_time")
    amounts = campaign.amounts
    features_df, dimensions = run_jobs_concurrently(
        spark,
        lambda: materialize(
            join_point_in_time_features(
                receipts_df, campaign.inputs, passthrough_cols, amounts
            )
        ),
        lambda: campaign.dimensions,
    )

    def evaluate_period(start: int) -> tuple | None:
        is_history = received_time < start
        label = F.when(is_history, flag(F.col("view_time") < start)).otherwise(
            F.col("label")
        )
        train_test_df = features_df.filter(
            floor_divide(received_time, period_hours) <= start // period_hours
        )
        train_test_df = train_test_df.withColumns(
            {"label": label, "training_label": flag(is_history)}
        )
        history_rows, history_viewed = (
            train_test_df.filter(is_history).agg(F.count("*"), F.sum("label")).first()
        )
        if not history_rows or history_viewed in (0, history_rows):
            return None
        model_df = FeaturePreprocessor.fit(
            dimensions, train_test_df, campaign.mode
        ).model_table(train_test_df)
        data = Dataset.from_model_table(
            model_df.drop("view_time"), stratify=False, validation_share=0
        )
        models = {
            "baseline": OfferRateModel.fit(data.fit),
            "hybrid": train_hybrid(data, budget),
        }
        scores_df = compute_normalized_entropy(
            score_models(models, data.test), ["model"]
        )
        baseline, hybrid = sorted(scores_df.collect())
        return (
            start,
            history_rows,
            history_viewed,
            hybrid.row_count,
            hybrid.viewed,
            baseline.ne,
            hybrid.ne,
        )

    periods = sorted(
        features_df.select(floor_divide(received_time, period_hours))
        .distinct()
        .collect()
    )
    period_starts = [period * period_hours for (period,) in periods[1:]]
    concurrency = fits_at_once(spark, features_df.count(), concurrent_periods)
    # Schedule the period with the longest history first, so that shorter jobs fill the idle cores.
    results = run_together(spark, evaluate_period, reversed(period_starts), concurrency)
    return create_report_df(spark, filter(None, reversed(results)), _REPORT_SCHEMA)

"""Join receipts to their features, then impute and encode them for modeling."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features.labels import get_training_rows
from offerlens.operators.checks import check_row_count
from offerlens.operators.encoding import (
    Levels,
    learn_levels,
    log1p_columns,
    encode_indexed_dummies,
    one_hot_encode,
)
from offerlens.operators.imputation import FillValues, fill_missing, learn_fill_values
from offerlens.operators.joins import star_join
from offerlens.schemas import RECEIPT_KEY
from offerlens.session import run_jobs_concurrently
from offerlens.sources.files import read_json, write_json
from offerlens.sources.warehouse import Warehouse

# Key and label columns of the model table, which are never used as features.
NON_FEATURE_COLUMNS = (*RECEIPT_KEY, "label", "training_label")

# The offer and customer columns that remain after constant and redundant ones are dropped.
OFFER_ATTRIBUTES = ("reward", "duration", "offer_type", "web", "social")
OFFER_COLUMNS = (*OFFER_ATTRIBUTES, "max_duration_view_portfolio")
CUSTOMER_ATTRIBUTES = ("gender", "age", "became_member_on")
CUSTOMER_DELAYS = ("max_duration_view_profile", "min_duration_view_profile")
LOG_TRANSFORMED_STATISTICS = (
    *CUSTOMER_DELAYS,
    "view_rate_profile",
    "max_amount",
    "avg_trx_cnt",
)

# A receipt's own view delay. It is null exactly when the label is 0, so it leaks the label.
LEAKING_FEATURE = "duration_view"

# All features of a joined receipt, and the nullable subset.
JOINED_FEATURES = (
    LEAKING_FEATURE,
    *OFFER_COLUMNS,
    *CUSTOMER_ATTRIBUTES,
    *LOG_TRANSFORMED_STATISTICS,
)
NULLABLE_FEATURES = tuple(
    name for name in JOINED_FEATURES if name not in ("web", "social")
)

# Levels encoded as dummy variables. Any other level, such as 'bogo' or 'F', is the baseline.
DUMMY_LEVELS = {"offer_type": ("discount", "informational"), "gender": ("M",)}


class FeatureMode(StrEnum):
    """Variants of the model table.

    NOTEBOOK aggregates view delays, then log-transforms them. Fill values come from all rows.

    SCRIPT log-transforms delays before aggregation, so customer delays are transformed twice. It
    imputes missing membership dates with the mean date instead of the most frequent one.

    SAFE is NOTEBOOK without test leakage. It excludes the receipt's own delay, ignores views
    after the cutoffs, and learns fill values from training rows only.

    POINT_IN_TIME is SAFE with each receipt's statistics computed from earlier hours only, which
    excludes its own outcome. New receipts use statistics over the full history.
    """

    NOTEBOOK = "notebook"
    SCRIPT = "script"
    SAFE = "safe"
    POINT_IN_TIME = "point-in-time"

    @property
    def can_predict(self) -> bool:
        """Whether all features are available before a receipt is viewed."""
        return self in (FeatureMode.SAFE, FeatureMode.POINT_IN_TIME)


def log_transform_customer_features(customer_features: DataFrame) -> DataFrame:
    """Select the customer columns used by the models and log-transform the skewed statistics."""
    selected = customer_features.select(
        "id", *CUSTOMER_ATTRIBUTES, *LOG_TRANSFORMED_STATISTICS
    )
    return log1p_columns(selected, LOG_TRANSFORMED_STATISTICS)


@dataclass(frozen=True)
class DimensionTables:
    """Offer features keyed by `offer_id` and customer features keyed by `person`."""

    offers: DataFrame
    customers: DataFrame

    @classmethod
    def from_features(
        cls,
        offer_features: DataFrame,
        customer_features: DataFrame,
        mode: FeatureMode = FeatureMode.NOTEBOOK,
    ) -> Self:
        """Prune and log-transform the full offer and customer feature tables."""
        offers = offer_features.select(F.col("id").alias("offer_id"), *OFFER_COLUMNS)
        if mode == FeatureMode.SCRIPT:
            # log1p is monotonic, so it can be applied after the min or max with the same result.
            offers = log1p_columns(offers, ["max_duration_view_portfolio"])
            customer_features = log1p_columns(customer_features, CUSTOMER_DELAYS)
        customers = log_transform_customer_features(
            customer_features
        ).withColumnRenamed("id", "person")
        return cls(offers, customers)

    def join(self, receipts: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Join features to receipts, dropping rows with no matching offer or customer."""
        tables = {"offer_id": self.offers, "person": self.customers}
        joined = star_join(receipts, tables, probe=probe)
        feature_columns = [
            name for name in joined.columns if name not in receipts.columns
        ]
        return joined.select(*receipts.columns, *feature_columns)

    def join_labelled(self, receipts: DataFrame) -> DataFrame:
        """Join features to split receipts and log-transform their view delay, preserving nulls."""
        facts = receipts.select(*NON_FEATURE_COLUMNS, LEAKING_FEATURE)
        return self.join(log1p_columns(facts, [LEAKING_FEATURE]))

    def join_checks(self, receipts: DataFrame, joined: DataFrame) -> DataFrame:
        """Check the receipt row count after the offer join and after both joins."""
        with_offer = star_join(receipts.select("offer_id"), {"offer_id": self.offers})
        offer_check = check_row_count("offer_join", with_offer, receipts)
        return offer_check.union(check_row_count("customer_join", joined, receipts))


def impute_from_all_rows(
    joined: DataFrame, columns: Sequence[str] = NULLABLE_FEATURES
) -> DataFrame:
    """Impute features with their mean or most frequent value over training and test rows."""
    return fill_missing(joined, learn_fill_values(joined, columns))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Preprocessing state fitted on historical data and used to transform new receipts.

    If `levels` is None, offer type and gender are encoded with the fixed `DUMMY_LEVELS`.
    """

    dimensions: DimensionTables
    mode: FeatureMode
    fill_values: FillValues
    origin_day: int | None
    levels: Levels | None = None

    @classmethod
    def fit(
        cls,
        dimensions: DimensionTables,
        joined: DataFrame,
        mode: FeatureMode,
        infer_levels: bool = False,
    ) -> Self:
        """Learn fill values, the earliest membership day and, optionally, categorical levels."""
        fit_df, columns = joined, list(NULLABLE_FEATURES)
        if mode.can_predict:
            fit_df = get_training_rows(joined)
            columns.remove(LEAKING_FEATURE)

        epoch_day = F.unix_date("became_member_on")
        mean_date = F.date_from_unix_date(F.floor(F.avg(epoch_day)).cast("int")).cast(
            "string"
        )
        fill_values, (origin_day, mean_date_text) = run_jobs_concurrently(
            joined.sparkSession,
            lambda: learn_fill_values(fit_df, columns),
            lambda: fit_df.agg(F.min(epoch_day), mean_date).first(),
        )
        if mode == FeatureMode.SCRIPT:
            fill_values = {**fill_values, "became_member_on": mean_date_text}
        levels = learn_levels(fit_df, list(DUMMY_LEVELS)) if infer_levels else None
        return cls(dimensions, mode, fill_values, origin_day, levels)

    def encode(self, joined: DataFrame) -> DataFrame:
        """Impute and numerically encode the features. Other columns pass through."""
        days_since_origin = F.unix_date("became_member_on") - F.lit(
            self.origin_day
        ).cast("int")
        imputed = fill_missing(joined, self.fill_values).withColumn(
            "became_member_on", days_since_origin
        )
        if self.levels is None:
            encoded = one_hot_encode(imputed, DUMMY_LEVELS)
        else:
            encoded = encode_indexed_dummies(imputed, self.levels)
        if self.mode.can_predict:
            return encoded.fillna(
                0, list(self.fill_values.keys() - DUMMY_LEVELS.keys())
            )
        return encoded

    def model_table(self, joined: DataFrame) -> DataFrame:
        """Return the keys, labels and this mode's numeric features for joined, labelled receipts."""
        encoded = self.encode(joined)
        return encoded.drop(LEAKING_FEATURE) if self.mode.can_predict else encoded

    def featurize(self, receipts: DataFrame) -> DataFrame:
        """Compute the same features for new receipts as for test receipts, without refitting."""
        return self.encode(self.dimensions.join(receipts))

    def save(self, path: str) -> None:
        """Save the preprocessor to a directory, overwriting any previous version."""
        spark = self.dimensions.offers.sparkSession
        tables = {
            "offers": self.dimensions.offers,
            "customers": self.dimensions.customers,
        }
        Warehouse(spark, path).save_all(tables)
        params = {
            name: value for name, value in vars(self).items() if name != "dimensions"
        }
        write_json(spark, f"{path}/learned.json", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by `save`."""
        warehouse = Warehouse(spark, path)
        params = read_json(spark, f"{path}/learned.json")
        return cls(
            DimensionTables(warehouse.table("offers"), warehouse.table("customers")),
            FeatureMode(params["mode"]),
            params["fill_values"],
            params["origin_day"],
            params.get("levels"),
        )

"""Campaign feature pipeline that lazily builds and caches tables derived from cleaned inputs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features import statistics
from offerlens.features.inputs import FolderInputs, CleanedInputs
from offerlens.features.labels import (
    TRAINING_QUANTILE,
    censor_views_after_cutoff,
    compute_customer_cutoffs,
    extract_cutoffs,
    get_test_rows,
    label_and_split,
    label_receipts,
    get_receipt_keys,
    split_receipts,
    summarize_split,
    get_training_rows,
)
from offerlens.features.model_table import (
    DimensionTables,
    FeatureMode,
    FeaturePreprocessor,
)
from offerlens.features.point_in_time import (
    join_point_in_time_features,
    get_full_history,
)
from offerlens.operators import checks
from offerlens.operators.joins import union_all
from offerlens.operators.skew import materialize_if_large
from offerlens.session import run_jobs_concurrently
from offerlens.sources.scratch import materialize, create_scratch_folder
from offerlens.sources.warehouse import Warehouse

# Warehouse table names for the pipeline's outputs.
EVENTS_TABLE = "transcript"
PAIRS_TABLE = "transcript_rec_view"
LABELS_TABLE = "transcript_labels"
CUTOFFS_TABLE = "transcript_quantile"
RECEIPTS_TABLE = "transcript_final"
TRAINING_TABLE = "transcript_training"
TEST_TABLE = "transcript_testing"
OFFER_FEATURES_TABLE = "portfolio"
CUSTOMER_FEATURES_TABLE = "profile"
COMBINED_TABLE = "combined"
MODEL_TABLE = "model_table"


@dataclass
class CampaignPipeline:
    """Pipeline that builds the model table from cleaned offers, customers and events.

    Stages with multiple consumers are saved to the warehouse and read back, so executor loss
    requires recomputing at most the running stage.

    By default, receipts are labelled and split in a single stage. Set `stepwise` to publish or
    validate the intermediate tables: labels and cutoffs are then saved first and read by the split.
    With `own_levels`, the one-hot categories for offer type and gender are learned from the data.
    """

    inputs: CleanedInputs
    warehouse: Warehouse
    mode: FeatureMode = FeatureMode.NOTEBOOK
    quantile: float = TRAINING_QUANTILE
    stepwise: bool = False
    own_levels: bool = False

    def __post_init__(self) -> None:
        self.mode = FeatureMode(self.mode)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        mode: FeatureMode = FeatureMode.NOTEBOOK,
        output: str | None = None,
        stepwise: bool = False,
    ) -> Self:
        """Create a pipeline over raw tables, saving stages to `output` or a scratch directory."""
        warehouse = Warehouse(spark, output or create_scratch_folder(spark))
        return cls(FolderInputs(spark, data_dir), warehouse, mode, stepwise=stepwise)

    def in_mode(self, mode: FeatureMode) -> Self:
        """Return a copy in `mode` that reuses the split and saves to a scratch directory."""
        spark = self.warehouse.spark
        pipeline = replace(
            self, warehouse=Warehouse(spark, create_scratch_folder(spark)), mode=mode
        )
        pipeline.receipts = self.receipts
        return pipeline

    @property
    def offers(self) -> DataFrame:
        """The cleaned offer catalogue."""
        return self.inputs.offers

    @property
    def customers(self) -> DataFrame:
        """The cleaned customer profiles."""
        return self.inputs.customers

    @property
    def events(self) -> DataFrame:
        """The cleaned event log."""
        return self.inputs.events

    @cached_property
    def amounts(self) -> DataFrame:
        """Non-null event amounts, parsed once and shared by the point-in-time stages."""
        return materialize_if_large(statistics.get_non_null_amounts(self.events))

    @cached_property
    def labels(self) -> DataFrame:
        """Deduplicated receipts with their label and view delay."""
        return self.warehouse.save(label_receipts(self.events), LABELS_TABLE)

    @cached_property
    def cutoffs(self) -> DataFrame:
        """The train/test cutoff time for each customer."""
        if self.stepwise:
            cutoffs = compute_customer_cutoffs(self.labels, self.quantile)
        else:
            cutoffs = extract_cutoffs(self.receipts)
        return self.warehouse.save(cutoffs, CUTOFFS_TABLE)

    @cached_property
    def receipts(self) -> DataFrame:
        """The labelled receipts, flagged as training or test rows."""
        if self.stepwise:
            receipts = split_receipts(self.labels, self.cutoffs)
        else:
            receipts = label_and_split(self.events, self.quantile)
        return self.warehouse.save(receipts, RECEIPTS_TABLE)

    @property
    def training(self) -> DataFrame:
        """The training receipts."""
        return get_training_rows(self.receipts)

    @cached_property
    def offer_features(self) -> DataFrame:
        """Per-offer features, aggregated over the history that the feature mode allows."""
        features = statistics.offer_features(self.offers, self._observed_receipts())
        return self.warehouse.save(features, OFFER_FEATURES_TABLE)

    @cached_property
    def customer_features(self) -> DataFrame:
        """Per-customer features, aggregated over the history that the feature mode allows."""
        receipts = self._observed_receipts()
        is_point_in_time = self.mode == FeatureMode.POINT_IN_TIME
        events = self.amounts if is_point_in_time else self.events
        features = statistics.customer_features(
            self.customers, receipts, events, is_point_in_time
        )
        return self.warehouse.save(features, CUSTOMER_FEATURES_TABLE)

    @cached_property
    def feature_tables(self) -> list[DataFrame]:
        """The offer and customer feature tables, built concurrently."""
        return self._branches(
            lambda: self.offer_features, lambda: self.customer_features
        )

    @cached_property
    def dimensions(self) -> DimensionTables:
        """The offer and customer dimension tables, limited to the columns the models use."""
        return DimensionTables.from_features(*self.feature_tables, self.mode)

    @cached_property
    def joined(self) -> DataFrame:
        """Receipts inner-joined with offer and customer features, before imputation."""
        if self.mode == FeatureMode.POINT_IN_TIME:
            return materialize(
                join_point_in_time_features(
                    self.receipts, self.inputs, amounts=self.amounts
                )
            )
        return materialize(self.dimensions.join_labelled(self.receipts))

    @cached_property
    def preparation(self) -> FeaturePreprocessor:
        """The feature preprocessor fitted on this campaign's history."""
        if self.mode == FeatureMode.POINT_IN_TIME:
            self._save_history()
            # In this mode the joined receipts do not depend on the feature tables.
            self._branches(lambda: self.joined, lambda: self.dimensions)
        return FeaturePreprocessor.fit(
            self.dimensions, self.joined, self.mode, self.own_levels
        )

    @property
    def model_table(self) -> DataFrame:
        """The joined receipts with imputed, numeric features."""
        return self.preparation.model_table(self.joined)

    def save_sides(self) -> None:
        """Save the training and test splits as separate tables."""
        splits = {
            TRAINING_TABLE: self.training,
            TEST_TABLE: get_test_rows(self.receipts),
        }
        self.warehouse.save_all(splits)

    def save_feature_tables(self) -> None:
        """Save all tables up to and including the offer and customer features."""
        self._branches(self.save_sides, lambda: self.feature_tables)

    def label_check(self) -> DataFrame:
        """Check that there is one labelled row per distinct receipt."""
        distinct_keys = get_receipt_keys(self.events).distinct()
        return checks.check_row_count("labels", self.labels, distinct_keys)

    def repeat_check(self) -> DataFrame:
        """Check that the event log has no duplicate receipts."""
        receipt_keys = get_receipt_keys(self.events)
        return checks.check_row_count("no_repeated_receipts", self.labels, receipt_keys)

    def cutoff_check(self) -> DataFrame:
        """Check that the train/test split preserves the receipt count."""
        return checks.check_row_count("cutoff_join", self.receipts, self.labels)

    def customer_check(self) -> DataFrame:
        """Check that there is one feature row per customer."""
        return checks.check_row_count(
            "customer_features", self.customer_features, self.customers
        )

    def join_checks(self) -> DataFrame:
        """Check that the offer and customer joins preserve the receipt count."""
        return self.dimensions.join_checks(self.receipts, self.joined)

    def row_count_checks(self) -> DataFrame:
        """Check that no stage drops or duplicates rows."""
        stage_checks = [self.label_check(), self.repeat_check(), self.cutoff_check()]
        return union_all([*stage_checks, self.customer_check(), self.join_checks()])

    def coverage_checks(self) -> DataFrame:
        """Check that the catalogue and the training receipts contain the same set of offers."""
        offer_ids = self.offers.select(F.col("id").alias("offer_id"))
        return checks.check_coverage(offer_ids, self.training, "offer_id", "offer")

    def split_checks(self) -> DataFrame:
        """Check that the time-based split leaves enough rows and customers for training."""
        return checks.check_split(summarize_split(self.receipts))

    def enforce_checks(self, strict: bool = False) -> DataFrame:
        """Run and log the row-count, coverage and split checks. Raise on failure if `strict`."""
        check_results = [
            self.row_count_checks(),
            self.coverage_checks(),
            self.split_checks(),
        ]
        return checks.enforce(union_all(check_results), strict)

    def publish(self, strict: bool = False) -> None:
        """Save the feature tables and run the data quality checks."""
        self.save_feature_tables()
        self.enforce_checks(strict)

    def _save_history(self) -> None:
        """Load the event log, then materialize the receipts and amounts concurrently."""
        run_jobs_concurrently(
            self.events.sparkSession, lambda: self.receipts, lambda: self.amounts
        )

    def _branches(self, *stages: Callable[[], object]) -> list:
        """Save the shared receipts table, then run the stages concurrently."""
        return run_jobs_concurrently(self.receipts.sparkSession, *stages)

    def _observed_receipts(self) -> DataFrame:
        """Return the receipts to aggregate into offer and customer features for this mode."""
        if self.mode == FeatureMode.POINT_IN_TIME:
            return get_full_history(self.receipts)
        if self.mode == FeatureMode.SAFE:
            return censor_views_after_cutoff(self.training)
        return self.training

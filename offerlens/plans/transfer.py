"""Evaluate how well a hybrid model trained in one market transfers to another."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens import schemas
from offerlens.features import cleaning
from offerlens.features.campaign import CampaignPipeline
from offerlens.features.labels import get_test_rows
from offerlens.models.dataset import Dataset, has_both_labels
from offerlens.models.evaluation import compute_normalized_entropy, roc_auc
from offerlens.models.serving import ViewPredictor
from offerlens.operators.skew import Transform, skew_aware_join, materialize_if_large
from offerlens.plans.cleaning import CleanedTables
from offerlens.plans.experiment import FULL_BUDGET, TrainingBudget, train_hybrid
from offerlens.session import create_report_df, run_jobs_concurrently, run_together
from offerlens.sources.files import overwrite_dataset
from offerlens.sources.json_lines import parse_lines
from offerlens.sources.scratch import materialize

_REPORT_SCHEMA = "model string, row_count bigint, viewed bigint, log_loss double, ne double, roc_auc double"


def load_numbered_lines(
    lines: Sequence[DataFrame], quarantine_dir: str
) -> CleanedTables:
    """Parse and clean the (line_id, line) tables of a market's offers, customers and events.

    Offers and customers are deduplicated by id, keeping the last line. Earlier duplicates, records
    with a null id and malformed lines are written to `quarantine_dir` with a rejection reason.
    """
    offer_lines, customer_lines, event_lines = lines

    def load_offers() -> DataFrame:
        raw = _parse_valid_records(
            offer_lines, schemas.RAW_OFFERS, f"{quarantine_dir}/offers"
        )
        return materialize(cleaning.clean_offers(raw))

    def load_customers() -> DataFrame:
        raw = _parse_valid_records(
            customer_lines, schemas.RAW_CUSTOMERS, f"{quarantine_dir}/customers"
        )
        return materialize(cleaning.clean_customers(raw))

    def load_events() -> DataFrame:
        quarantine_path = f"{quarantine_dir}/events"
        return _parse_valid_records(
            event_lines, schemas.RAW_EVENTS, quarantine_path, cleaning.clean_events
        )

    return CleanedTables(
        *run_jobs_concurrently(
            event_lines.sparkSession, load_offers, load_customers, load_events
        )
    )


@dataclass(frozen=True)
class NumberedLines:
    """The tables from `load_numbered_lines`, loaded lazily to avoid blocking other work."""

    lines: Sequence[DataFrame]
    quarantine: str

    @cached_property
    def _tables(self) -> CleanedTables:
        return load_numbered_lines(self.lines, self.quarantine)

    @property
    def offers(self) -> DataFrame:
        """The offer catalogue."""
        return self._tables.offers

    @property
    def customers(self) -> DataFrame:
        """The customer profiles."""
        return self._tables.customers

    @property
    def events(self) -> DataFrame:
        """The event log."""
        return self._tables.events


def compare_transfer(
    source: CampaignPipeline,
    target: CampaignPipeline,
    output: str,
    budget: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Evaluate a 'local' hybrid model and one 'transferred' from `source` on `target`'s test set.

    Each predictor is saved to `output` and reloaded for scoring. It uses its own imputation values
    and reference date with the target market's receipt statistics. A market is skipped if its fit
    split does not contain both classes.
    """
    spark = source.warehouse.spark
    markets = {"local": target, "transferred": source}

    def train(name: str) -> str | None:
        dataset = Dataset.from_model_table(markets[name].model_table)
        if not has_both_labels(dataset.fit):
            return None
        predictor = ViewPredictor(
            markets[name].preparation, train_hybrid(dataset, budget)
        )
        predictor.save(spark, f"{output}/predictors/{name}")
        return name

    trained_names = filter(None, run_together(spark, train, markets))
    test_receipts = get_test_rows(target.joined)

    def evaluate(name: str) -> tuple:
        predictor = ViewPredictor.load(spark, f"{output}/predictors/{name}")
        scored = predictor.model.score(predictor.preparation.model_table(test_receipts))
        scores = materialize_if_large(scored.select("label", "probability"))
        ne_row, auc_row = run_jobs_concurrently(
            spark,
            lambda: compute_normalized_entropy(scores).first(),
            lambda: roc_auc(scores).first(),
        )
        return (
            name,
            ne_row.row_count or 0,
            ne_row.viewed or 0,
            ne_row.log_loss,
            ne_row.ne,
            auc_row.auc,
        )

    return create_report_df(
        spark, run_together(spark, evaluate, trained_names), _REPORT_SCHEMA
    )


def _parse_valid_records(
    lines: DataFrame,
    schema: StructType,
    quarantine_path: str,
    clean: Transform | None = None,
) -> DataFrame:
    accepted, rejected = parse_lines(lines, schema, clean)
    if "id" in schema.names:
        keyed = accepted.withColumn("id", F.col("record.id"))
        last_lines = keyed.groupBy("id").agg(F.max("line_id").alias("last_line"))
        is_superseded = F.col("line_id") < F.col("last_line")
        reason = F.when(F.isnull("id"), "null_id").when(is_superseded, "repeated_id")
        flagged = skew_aware_join(keyed, last_lines, ["id"], "left").withColumn(
            "reason", reason
        )
        rejected_by_id = flagged.filter(F.isnotnull("reason")).withColumn(
            "line", F.to_json("record")
        )
        rejected = rejected.union(rejected_by_id.select(*rejected.columns))
        accepted = flagged.filter(F.isnull("reason"))
    overwrite_dataset(rejected, quarantine_path)
    return accepted.select("record.*")

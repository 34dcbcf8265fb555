"""A feature build that resumes from its completed stages after an interruption."""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from offerlens import __version__
from offerlens.features import cleaning, labels, statistics
from offerlens.features.model_table import (
    DimensionTables,
    FeatureMode,
    FeaturePreprocessor,
)
from offerlens.operators.skew import materialize_if_large
from offerlens.session import create_report_df, run_together
from offerlens.sources import files, tables
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Warehouse

# Completion marker, written to a stage's folder after its table. Overwriting the table deletes it.
STAMP_FILE = "_stamp.json"


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that builds one table from raw tables or upstream stages."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    settings: dict[str, float] = field(default_factory=dict)


class StageResult(NamedTuple):
    """The build log entry for one stage."""

    stage: str
    reused: bool
    row_count: int


def feature_stages(
    quantile: float = labels.TRAINING_QUANTILE,
    max_age: int = cleaning.MAX_AGE,
    max_amount: float = cleaning.MAX_AMOUNT,
) -> list[Stage]:
    """Return the eight stages from the raw tables to the model table, in dependency order."""
    return [
        Stage("clean_offers", (tables.OFFERS,), cleaning.clean_offers),
        Stage(
            "clean_customers",
            (tables.CUSTOMERS,),
            cleaning.clean_customers,
            {"max_age": max_age},
        ),
        Stage(
            "clean_events",
            (tables.EVENTS,),
            cleaning.clean_events,
            {"max_amount": max_amount},
        ),
        Stage("label_receipts", ("clean_events",), labels.label_receipts),
        Stage(
            "split_receipts",
            ("label_receipts",),
            _split_receipts,
            {"quantile": quantile},
        ),
        Stage(
            "offer_features", ("clean_offers", "split_receipts"), _build_offer_features
        ),
        Stage(
            "customer_features",
            ("clean_customers", "split_receipts", "clean_events"),
            _build_customer_features,
        ),
        Stage(
            "model_table_notebook",
            ("split_receipts", "offer_features", "customer_features"),
            _build_model_table,
        ),
    ]


def resume_feature_build(
    spark: SparkSession, data_dir: str, output: str, stages: list[Stage] | None = None
) -> DataFrame:
    """Build the missing or stale stages in `output` and return a log with one row per stage."""
    results = run_stages(stages or feature_stages(), data_dir, Warehouse(spark, output))
    return create_report_df(
        spark, results, "stage string, reused boolean, row_count bigint"
    )


def run_stages(
    stages: list[Stage], data_dir: str, warehouse: Warehouse
) -> Iterator[StageResult]:
    """Build and save the stages in order, yielding a result as each completes.

    A saved table is reused only if its completion marker matches the current input files,
    settings and library version, and the table still has the recorded row count.
    """
    spark = warehouse.spark
    raw_names = {name for stage in stages for name in stage.inputs} - {
        stage.name for stage in stages
    }
    dfs = {name: tables.read_table(spark, data_dir, name) for name in raw_names}
    paths = [tables.table_path(data_dir, name) for name in dfs]
    fingerprints = dict(
        zip(dfs, run_together(spark, partial(files.listing_digest, spark), paths))
    )

    for stage in stages:
        hash_inputs = [
            __version__,
            stage.name,
            stage.settings,
            [fingerprints[n] for n in stage.inputs],
        ]
        fingerprint = hashlib.sha256(
            json.dumps(hash_inputs, sort_keys=True).encode()
        ).hexdigest()
        marker_path = f"{warehouse.path(stage.name)}/{STAMP_FILE}"
        marker = _read_stamp(spark, marker_path)

        reused = marker.get("origin") == fingerprint
        if reused:
            table = spark.read.schema(marker["columns"]).parquet(
                warehouse.path(stage.name)
            )
            reused = table.count() == marker["row_count"]
        if not reused:
            stage_df = stage.build(
                *[dfs[name] for name in stage.inputs], **stage.settings
            )
            table = warehouse.save(stage_df, stage.name)
            marker = {
                "origin": fingerprint,
                "columns": table.schema.toDDL(),
                "row_count": table.count(),
            }
            files.write_json(spark, marker_path, marker)

        dfs[stage.name], fingerprints[stage.name] = table, fingerprint
        yield StageResult(stage.name, reused, marker["row_count"])


def _read_stamp(spark: SparkSession, path: str) -> dict:
    """Read the completion marker at `path`. Return an empty dict if it is missing or truncated."""
    try:
        return files.read_json(spark, path) if files.exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def _split_receipts(labelled: DataFrame, quantile: float) -> DataFrame:
    cutoffs = materialize_if_large(labels.compute_customer_cutoffs(labelled, quantile))
    return labels.split_receipts(labelled, cutoffs)


def _build_offer_features(offers: DataFrame, receipts: DataFrame) -> DataFrame:
    return statistics.offer_features(offers, labels.get_training_rows(receipts))


def _build_customer_features(
    customers: DataFrame, receipts: DataFrame, events: DataFrame
) -> DataFrame:
    return statistics.customer_features(
        customers, labels.get_training_rows(receipts), events
    )


def _build_model_table(
    receipts: DataFrame, offers: DataFrame, customers: DataFrame
) -> DataFrame:
    dimensions = DimensionTables.from_features(offers, customers)
    joined = materialize(dimensions.join_labelled(receipts))
    return FeaturePreprocessor.fit(
        dimensions, joined, FeatureMode.NOTEBOOK
    ).model_table(joined)

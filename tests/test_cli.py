"""End-to-end tests of the batch jobs, run through the CLI."""

import json
import math
from pathlib import Path

import pytest

from offerlens.cli import main
from offerlens.queries import features_sql, labels_sql
from offerlens.sources import tables
from offerlens.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, run_sql


def export_json_lines(data_dir: str, table: str, output_dir: Path) -> str:
    columns, rows = run_sql(f"FROM {table}", data_dir)
    if table in (tables.OFFERS, tables.CUSTOMERS):
        # Exports can contain duplicate records, which must not fan out the receipts joined to them.
        rows.append(rows[0])
    path = output_dir / f"{table}.json"
    with path.open("w") as file:
        for row in rows:
            values = [
                None if isinstance(v, float) and not math.isfinite(v) else v
                for v in row
            ]
            print(json.dumps(dict(zip(columns, values))), file=file)
    return str(path)


def raw_file_options(data_dir: str, output_dir: Path) -> list[str]:
    inputs = {
        "offers": tables.OFFERS,
        "customers": tables.CUSTOMERS,
        "events": tables.EVENTS,
    }
    return [
        f"--{name}={export_json_lines(data_dir, table, output_dir)}"
        for name, table in inputs.items()
    ]


def test_stages_pass_data_through_files_and_tables(
    spark, awkward_dir, tmp_path, capsys
):
    cleaned_dir, warehouse_dir, report_dir = (
        str(tmp_path / name) for name in ("cleaned", "tables", "report")
    )
    input_options = raw_file_options(awkward_dir, tmp_path)
    assert (
        main(["clean", *input_options, "--output", cleaned_dir, "--save", report_dir])
        == 0
    )
    manifest = {row[:2]: row[2:] for row in spark.read.parquet(report_dir).collect()}
    assert len(manifest) == 18
    assert manifest["profile_clean", "gender"] == (15, 3, 6)

    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.save(spark.range(1), "transcript_quantile")
    assert (
        main(
            [
                "features",
                "--cleaned",
                cleaned_dir,
                "--tables",
                warehouse_dir,
                "--save",
                report_dir,
            ]
        )
        == 0
    )
    totals = {row[:2]: row[2:] for row in spark.read.parquet(report_dir).collect()}
    assert totals["portfolio", "reward"] == (6, 1, 23.0)
    cutoffs_df = warehouse.table("transcript_quantile")
    assert_matches_sql(cutoffs_df, labels_sql.CUSTOMER_CUTOFFS_SQL, awkward_dir)

    assert main(["combine", "--tables", warehouse_dir, "--strict"]) == 1
    assert "combined" not in warehouse.names()
    assert main(["combine", "--tables", warehouse_dir]) == 0
    combined_df = warehouse.table("combined")
    assert_matches_sql(combined_df, features_sql.BUILD_COMBINED_TABLE_SQL, awkward_dir)
    assert (
        main(
            [
                "sql",
                "--tables",
                warehouse_dir,
                "SELECT 'offers: ' || count(*) FROM portfolio",
            ]
        )
        == 0
    )
    assert "offers: 6" in capsys.readouterr().out


def test_models_train_on_saved_tables_with_custom_tree_config(
    spark, awkward_dir, tmp_path
):
    cleaned_dir, warehouse_dir, report_dir = (
        str(tmp_path / name) for name in ("cleaned", "tables", "report")
    )
    assert (
        main(
            ["clean", *raw_file_options(awkward_dir, tmp_path), "--output", cleaned_dir]
        )
        == 0
    )
    assert (
        main(
            [
                "features",
                "--cleaned",
                cleaned_dir,
                "--tables",
                warehouse_dir,
                "--no-pairs",
            ]
        )
        == 0
    )
    config_path = tmp_path / "trees.json"
    config_path.write_text('{"trees": 2, "max_depth": 2}')
    options = [
        "--mode=point-in-time",
        "--budget=quick",
        f"--trees={config_path}",
        f"--save={report_dir}",
    ]
    assert main(["models", "--tables", warehouse_dir, *options]) == 0

    warehouse = Warehouse(spark, warehouse_dir)
    assert "transcript_rec_view" not in warehouse.names()
    model_table_df = warehouse.table("model_table")
    assert_matches_sql(
        model_table_df, features_sql.MODEL_TABLE_POINT_IN_TIME_SQL, awkward_dir
    )
    assert (
        sum(row.row_count for row in spark.read.parquet(report_dir).collect())
        == 3 * model_table_df.count()
    )


def test_strict_cleaning_fails_on_unparseable_dates(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "cleaned"
    input_options = raw_file_options(awkward_dir, tmp_path)
    assert main(["clean", *input_options, f"--output={output_dir}", "--strict"]) == 1
    assert not (output_dir / "profile_clean").exists()


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "split_summary\n    The size, share and number of customers"
        in capsys.readouterr().out
    )


def test_runs_query_by_name(spark, small_dir, capsys):
    assert main(["query", "cleaning_impact", "--data", small_dir]) == 0
    assert "gender_other" in capsys.readouterr().out


def test_stream_with_no_input_writes_empty_table(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    result_dir = str(tmp_path / "result")
    input_dir.mkdir()
    options = [
        f"--inbox={input_dir}",
        f"--output={tmp_path / 'job'}",
        f"--save={result_dir}",
    ]
    assert main(["stream", "events", *options]) == 0
    assert spark.read.parquet(result_dir).isEmpty()

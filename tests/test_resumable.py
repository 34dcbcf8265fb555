from itertools import islice
from pathlib import Path

from offerlens.plans.resumable import (
    STAMP_FILE,
    feature_stages,
    resume_feature_build,
    run_stages,
)
from offerlens.queries.features_sql import MODEL_TABLE_NOTEBOOK_SQL
from offerlens.sources import tables
from offerlens.sources.warehouse import Warehouse
from tests import made_up_tables
from tests.support import assert_matches_sql


def run_and_get_rebuilt_stages(spark, data_dir, output_dir, stages):
    log_df = resume_feature_build(spark, data_dir, str(output_dir), stages)
    return [row.stage for row in log_df.collect() if not row.reused]


def test_interrupted_build_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    completed = list(islice(run_stages(feature_stages(), awkward_dir, warehouse), 5))
    spark.range(3).write.parquet(warehouse.path("offer_features"))
    files = {
        file for result in completed for file in (tmp_path / result.stage).iterdir()
    }

    remaining = ["offer_features", "customer_features", "model_table_notebook"]
    assert (
        run_and_get_rebuilt_stages(spark, awkward_dir, tmp_path, feature_stages())
        == remaining
    )
    assert all(file.exists() for file in files)
    assert_matches_sql(
        warehouse.table(remaining[-1]), MODEL_TABLE_NOTEBOOK_SQL, awkward_dir
    )


def test_changed_inputs_or_settings_rebuild_only_dependent_stages(spark, tmp_path):
    data_dir = made_up_tables.write(
        tmp_path / "raw", made_up_tables.make_edge_case_tables()
    )
    output_dir = tmp_path / "out"
    assert (
        len(
            run_and_get_rebuilt_stages(
                spark, data_dir, output_dir, feature_stages()[:6]
            )
        )
        == 6
    )

    median_stages = feature_stages(quantile=0.5)[:6]
    assert run_and_get_rebuilt_stages(spark, data_dir, output_dir, median_stages) == [
        "split_receipts",
        "offer_features",
    ]
    Path(tables.table_path(data_dir, tables.OFFERS)).touch()
    assert run_and_get_rebuilt_stages(spark, data_dir, output_dir, median_stages) == [
        "clean_offers",
        "offer_features",
    ]
    assert run_and_get_rebuilt_stages(spark, data_dir, output_dir, median_stages) == []


def test_missing_part_file_or_truncated_stamp_file_triggers_rebuild(
    spark, awkward_dir, tmp_path
):
    cleaning_stages = feature_stages()[:3]
    run_and_get_rebuilt_stages(spark, awkward_dir, tmp_path, cleaning_stages)
    next((tmp_path / "clean_offers").glob("part-*")).unlink()
    (tmp_path / "clean_events" / f".{STAMP_FILE}.crc").unlink()
    (tmp_path / "clean_events" / STAMP_FILE).write_text('{"origin": ')
    assert run_and_get_rebuilt_stages(
        spark, awkward_dir, tmp_path, cleaning_stages
    ) == ["clean_offers", "clean_events"]

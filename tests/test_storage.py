import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from offerlens.queries.cleaning import clean_offers
from offerlens.session import create_report_df, run_together
from offerlens.sources import keyed_table
from offerlens.sources.files import exists
from offerlens.sources.keyed_table import KeyedTable
from offerlens.sources.scratch import (
    materialize,
    get_result_folder,
    scratch_scope,
    get_scratch_root,
)
from offerlens.sources.warehouse import Warehouse
from tests.support import to_multiset

# Synthetic edge-case strings for CSV writers and readers.
TEXTS = [
    *[
        None,
        "",
        " ",
        " x\t",
        "a,b",
        '"',
        '""',
        ' "a" ',
        "\\",
        'a\\"',
        "\\N",
        "null",
        "007",
    ],
    *["\n", "\r", "a\r\nb", "x\na,b\n", "#c", "\ufeffx", "\x00", "é🎁", "a", "b"],
]


def test_saved_table_can_be_overwritten_from_itself_and_queried_in_new_session(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    saved_df = warehouse.save(spark.range(4), "numbers")
    warehouse.save(saved_df.withColumn("id", F.col("id") * 10), "numbers")
    (tmp_path / "unfinished").mkdir()
    reopened_warehouse = Warehouse(spark.newSession(), str(tmp_path))
    assert reopened_warehouse.names() == ["numbers"]
    assert reopened_warehouse.sql("SELECT sum(id) FROM numbers").first()[0] == 60


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_warehouse_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="table name"):
        Warehouse(spark, str(tmp_path)).save(spark.range(1), name)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert exists(spark, scoped_file)
    assert not exists(spark, scoped_file)
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_scratch_scope_cleans_up_after_concurrent_jobs(spark):
    with scratch_scope():
        materialized_dfs = run_together(
            spark, materialize, [spark.range(0, 3, 1, 1)] * 2
        )
        files = [file for df in materialized_dfs for file in df.inputFiles()]
    assert len(files) == 2
    assert not any(exists(spark, file) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    ddl = "key string, state int"
    table = KeyedTable(spark, str(tmp_path), ddl, ["key"], max_parts=2)
    assert not table.exists()
    assert table.read().isEmpty()
    table.create(create_report_df(spark, [("kept", 0), (None, 0)], ddl))
    for batch_id in (-1, 2, 10, 10):
        table.upsert(
            create_report_df(
                spark, [(None, batch_id), (f"new {batch_id}", batch_id)], ddl
            ),
            batch_id,
        )
    expected = [("kept", 0), (None, 10), ("new -1", -1), ("new 2", 2), ("new 10", 10)]
    assert to_multiset(table.read()) == to_multiset(expected)
    assert not any("base" in file.split("/") for file in table.read().inputFiles())
    with pytest.raises(ValueError, match="older"):
        table.upsert(table.read(), 3)


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    table.upsert(spark.range(9), 1)
    (tmp_path / "changes_1" / "_SUCCESS").unlink()
    assert (table.has_batch(0), table.has_batch(1)) == (True, False)
    table.upsert(spark.range(2), 1)
    assert to_multiset(table.read()) == to_multiset([(0,), (1,)])


def test_small_batches_are_compacted_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, state bigint", ["id"], max_parts=4
    )
    table.create(spark.range(50_000).withColumn("state", F.xxhash64("id")))
    for batch_id in range(40):
        table.upsert(
            create_report_df(
                spark, [(0, batch_id), (-1 - batch_id, batch_id)], table.ddl
            ),
            batch_id,
        )
    dir_names = [path.name for path in tmp_path.iterdir()]
    assert len(dir_names) <= 2 * table.max_parts
    assert "base" in dir_names
    assert not any(name.startswith("snapshot") for name in dir_names)
    assert to_multiset(table.read().filter("id <= 0")) == to_multiset(
        [(0, 39), *((-1 - n, n) for n in range(40))]
    )
    assert all(map(table.has_batch, (0, 17, 39)))


def test_superseded_dirs_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], max_parts=2)
    table.upsert(spark.range(1), 0)
    monkeypatch.setattr(keyed_table, "_own_folders", set())
    for batch_id in range(1, 4):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert str(tmp_path / "changes_0") in table.superseded()
    assert not (tmp_path / "changes_1").exists()
    assert table.read().count() == 4


def test_rerun_overwrites_default_output_for_same_data_dir(
    spark, awkward_dir, empty_dir
):
    first_run_files = clean_offers(spark, awkward_dir).inputFiles()
    assert clean_offers(spark, awkward_dir).count() == 6
    assert clean_offers(spark, empty_dir).isEmpty()
    assert not any(exists(spark, file) for file in first_run_files)
    warehouse = Warehouse(
        spark, get_result_folder(spark, f"{awkward_dir}/", "clean_offers")
    )
    assert warehouse.table("portfolio_clean").count() == 6

"""Scratch storage in the cluster's shared checkpoint folder."""

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

logger = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which also receives MLlib's checkpoints.

    Only a session that runs in one process may leave it unset. It then gets a temporary folder,
    which goes away with the application.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="offerlens-")
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
        logger.info(
            "%s is not set, so %s stands in for this run", CHECKPOINT_SETTING, folder
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir`, defaulting to the `get_result_folder` path, which reruns overwrite."""
    folder = output_dir or get_result_folder(spark, data_dir, name)
    logger.info("Saving results in %s", folder)
    return folder


def get_result_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the output path for result `name` of `data_dir`. The path is stable across runs."""
    fs, hadoop_path = resolve_hadoop_path(spark, data_dir)
    path_hash = hashlib.sha256(
        fs.makeQualified(hadoop_path).toString().encode()
    ).hexdigest()
    return f"{get_scratch_root(spark)}/offerlens-results/{path_hash[:16]}/{name}"


def create_application_folder(spark: SparkSession) -> str:
    """Create a folder under the scratch root that is deleted when the application exits."""
    return _create_folder(spark, None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder, deleted when the active scope (or else the application) exits."""
    return _create_folder(spark, _scope.get())


def _create_folder(spark: SparkSession, scope: ExitStack | None) -> str:
    folder = f"{get_scratch_root(spark)}/offerlens-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope:
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block when it exits.

    This keeps long-running streams from accumulating them. Any results that depend on these
    folders must be written out before the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in scratch storage and read it back, truncating the lineage.

    The copy survives executor loss, supports column pruning, and gives the optimizer accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

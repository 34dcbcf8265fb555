"""Small-file I/O and folder listing utilities for Hadoop-compatible file systems."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the folders in `root` that have a `_SUCCESS` marker."""
    fs, pattern = resolve_hadoop_path(spark, f"{root}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def overwrite_dataset(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> None:
    """Write a dataset to `path`, refusing to overwrite anything but previous Spark output."""
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")))

    if fs.exists(hadoop_path):
        if fs.isFile(hadoop_path) or count_matches("[^_.]*") > count_matches("part-*"):
            raise FileExistsError(
                f"{path} holds something other than earlier Spark output"
            )
    rows.write.save(path, file_format, mode="overwrite", **options)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as a model config, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by `write_json`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a plain or compressed text file without running a Spark job."""
    hadoop, fs, hadoop_path = spark._jvm.org.apache.hadoop, *resolve_hadoop_path(
        spark, path
    )
    codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    stream = fs.open(hadoop_path)
    line = hadoop.io.Text()
    try:
        hadoop.util.LineReader(
            codec.createInputStream(stream) if codec else stream
        ).readLine(line)
    finally:
        stream.close()
    return line.toString().removeprefix("\ufeff")


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under `path` is added, removed or rewritten.

    Only file paths, sizes and modification times are hashed; file contents are not read.
    """
    listing_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    file_count, digest = listing_df.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    return f"{file_count}:{digest}"

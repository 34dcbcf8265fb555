"""A merge-on-read Parquet table that supports upserts by writing only the changed rows."""

import math
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.session import create_report_df
from offerlens.sources.files import (
    list_committed_folders,
    resolve_hadoop_path,
    overwrite_dataset,
    get_size_bytes,
)

# Parquet skips pages using min/max key statistics, so smaller pages mean less data is read.
PAGE_ROWS = 2_000

_BASE_SEGMENT = "base"
_SEGMENT_NAME_PATTERN = re.compile(
    r"base|(?:changes|merged|snapshot)_(-?\d+)(?:_(-?\d+))?"
)

# Folders written by this process. Cleanup never deletes any others.
_own_folders: set[str] = set()


class _Segment(NamedTuple):
    """A folder covering batches `first` through `last`. Snapshots also include the base rows."""

    name: str
    first: float
    last: float

    @classmethod
    def named(cls, name: str) -> Self:
        first, last = _SEGMENT_NAME_PATTERN.fullmatch(name).groups()
        if name == _BASE_SEGMENT:
            return cls(name, -math.inf, -math.inf)
        return cls(name, int(first), int(last or first))

    @property
    def is_complete(self) -> bool:
        return self.name.startswith((_BASE_SEGMENT, "snapshot"))


class KeyedTable:
    """A table with one key-sorted segment of changes per batch. Reads get the latest row per key.

    A segment is visible only once Spark has committed it, so an interrupted write is safe to
    retry. When there are more than `max_parts` segments, the recent ones are compacted. An older
    segment is included only once the newer ones add up to its size, so most of the table is
    rewritten only when it has roughly doubled.

    Superseded segments are retained for in-flight readers until the next compaction, which deletes
    those written by this process. Segments from earlier runs are listed by `superseded` and must
    be deleted by their owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        max_parts: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.columns = StructType.fromDDL(ddl).names
        self.keys = list(keys)
        self.max_parts = max(max_parts, 2)

    def exists(self) -> bool:
        """Return whether the table has any committed segments."""
        return bool(self._parts())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied or falls within a compacted batch range."""
        return any(
            segment.first <= batch_id <= segment.last for segment in self._parts()
        )

    def create(self, rows: DataFrame) -> None:
        """Write the table's initial rows. Must be called before the first batch is applied."""
        if any(segment.name != _BASE_SEGMENT for segment in self._parts()):
            raise ValueError(f"{self.path} has already taken batches")
        self._write(rows.repartitionByRange(*self.keys), _BASE_SEGMENT)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update `rows` by key. Only the most recent batch can be replayed."""
        prior_segments = [
            s
            for s in _get_live_segments(self._parts())
            if s.name != f"changes_{batch_id}"
        ]
        if prior_segments and batch_id <= prior_segments[-1].last:
            raise ValueError(
                f"Batch {batch_id} is older than the last one of {self.path}"
            )
        self._write(rows, f"changes_{batch_id}")
        if len(prior_segments) >= self.max_parts:
            self._retire()
            self._merge_recent(prior_segments)

    def read(self) -> DataFrame:
        """Return the latest row for each key, using null-safe key comparison.

        Only the changes are sorted. As long as they are small, the oldest segment is not shuffled.
        """
        return self._latest_rows(_get_live_segments(self._parts()))

    def written_rows(self) -> DataFrame:
        """Scan the live segments without deduplicating, so outdated row versions may be included.

        This avoids a shuffle, and filters on the first key column benefit from page skipping.
        """
        return self._scan(_get_live_segments(self._parts()))

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments, which new readers no longer use."""
        segments = self._parts()
        return sorted(
            self._folder(s.name)
            for s in set(segments) - set(_get_live_segments(segments))
        )

    def _latest_rows(self, segments: list[_Segment]) -> DataFrame:
        oldest_df = self._scan(segments[:1])
        if len(segments) < 2:
            return oldest_df
        change_dfs = [
            self._scan([s]).withColumn("_batch", F.lit(s.last)) for s in segments[1:]
        ]
        changes_df = reduce(DataFrame.union, change_dfs)
        join_condition = [
            oldest_df[key].eqNullSafe(changes_df[key]) for key in self.keys
        ]
        unchanged_df = oldest_df.join(changes_df, join_condition, "left_anti")
        if len(change_dfs) > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            )
            changes_df = changes_df.withColumn("_age", row_num).filter("_age = 1")
        return unchanged_df.union(changes_df.select(*self.columns))

    def _merge_recent(self, segments: list[_Segment]) -> None:
        sizes = [
            get_size_bytes(self.spark, self._folder(segment.name))
            for segment in segments
        ]
        start = len(segments) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = segments[start:]
        prefix = "snapshot" if to_compact[0].is_complete else "merged"
        first_batch_id = min(s.first for s in to_compact if s.name != _BASE_SEGMENT)
        compacted_df = self._latest_rows(to_compact).repartitionByRange(*self.keys)
        self._write(compacted_df, f"{prefix}_{first_batch_id}_{to_compact[-1].last}")

    def _retire(self) -> None:
        for folder in _own_folders.intersection(self.superseded()):
            fs, hadoop_path = resolve_hadoop_path(self.spark, folder)
            fs.delete(hadoop_path, True)
            _own_folders.discard(folder)

    def _write(self, rows: DataFrame, name: str) -> None:
        sorted_df = rows.select(*self.columns).sortWithinPartitions(*self.keys)
        overwrite_dataset(
            sorted_df, self._folder(name), **{"parquet.page.row.count.limit": PAGE_ROWS}
        )
        _own_folders.add(self._folder(name))

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_report_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(
            *(self._folder(s.name) for s in segments)
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _parts(self) -> list[_Segment]:
        names = filter(
            _SEGMENT_NAME_PATTERN.fullmatch,
            list_committed_folders(self.spark, self.path),
        )
        return [_Segment.named(name) for name in names]


def _get_live_segments(segments: list[_Segment]) -> list[_Segment]:
    """Return the minimal set of segments that covers every batch exactly once, oldest first."""
    live: list[_Segment] = []
    for segment in sorted(
        segments, key=lambda s: (-s.last, not s.is_complete, s.first)
    ):
        if not live or (segment.last < live[-1].first and not live[-1].is_complete):
            live.append(segment)
    return live[::-1]

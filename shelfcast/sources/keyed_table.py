"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite.

Each write creates a new numbered directory (a part), which is committed once Spark writes its
``_SUCCESS`` marker. Partial writes are never visible and are safe to retry. Files are never modified
or deleted, so writes do not affect concurrent readers. Only one writer at a time is supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import year_month
from shelfcast.sources.folders import join_path, exists, list_folder

PART_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>full|changes)-(?:batch(?P<batch>\d+)-)?\w+"
)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed Parquet table stored at ``path``.

    ``combine`` reduces rows to one per key, for example by summing them or keeping the latest.
    Its result must not depend on how the rows are split between calls. If it is omitted, incoming
    rows must be unique per key and the last write wins.

    Micro-batch jobs pass ``batch_id`` to make writes idempotent: if the last batch is replayed
    after a restart, it is not applied twice.

    With ``by_month``, rows are partitioned by the month of ``date``, which must be one of the keys, and
    reads can be pruned to specific months.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 16
    by_month: bool = False

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_parts())

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the current snapshot. Base rows are re-aggregated only if their key has changes."""
        parts = self._live_parts()
        base_df = self._scan(parts[:1], months)
        if len(parts) <= 1:
            return base_df

        keys = list(self.keys)
        changes_df = self._scan(parts[1:], months)
        changed_keys = changes_df.select(keys)
        if self.combine:
            changes_df = self.combine(
                base_df.join(changed_keys, keys, "left_semi").unionByName(changes_df)
            )
        elif len(parts) > 2 and changes_df.inputFiles():
            latest_row = F.max_by(F.struct(*changes_df.columns), "_metadata.file_path")
            changes_df = (
                changes_df.groupBy(keys).agg(latest_row.alias("row")).select("row.*")
            )
        return (
            base_df.join(changed_keys, keys, "left_anti")
            .unionByName(changes_df)
            .select(base_df.columns)
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which must already be unique per key."""
        if not self._is_replay(df, batch_id):
            self._write(df, "full", batch_id)

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``. The cost scales with the size of the changes, not the size of the table."""
        if self._is_replay(df, batch_id):
            return
        self._write(self.combine(df) if self.combine else df, "changes", batch_id)
        if len(self._live_parts()) > self.compact_after:
            # Carry the batch id over to the compacted part, since earlier parts may be deleted.
            self._write(self.read(), "full", self.last_batch())

    def version(self) -> int | None:
        """Return the table version, which increases with every committed write."""
        return max((int(part["number"]) for part in self._live_parts()), default=None)

    def changes_since(self, version: int | None) -> DataFrame | None:
        """Return all rows merged after ``version``, for incrementally updating a derived table.

        Returns None if ``version`` is None or a later part has been deleted, in which case the derived
        table must be fully rebuilt.
        """
        if version is None:
            return None
        newer = [part for part in self._parts() if int(part["number"]) > version]
        if newer and len(newer) < int(newer[-1]["number"]) - version:
            return None
        return self._scan(
            [
                part
                for part in newer
                if part["kind"] == "changes" and self._is_complete(part)
            ]
        )

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch."""
        committed = (
            part
            for part in reversed(self._parts())
            if part["batch"] and self._is_complete(part)
        )
        return next((int(part["batch"]) for part in committed), None)

    def superseded(self) -> list[str]:
        """List the directories that ``read`` no longer uses, for an external retention job to delete."""
        live_parts = self._live_parts()
        names = [part.string for part in self._parts()]
        return [
            join_path(self.path, name)
            for name in names
            if live_parts and name < live_parts[0].string
        ]

    def _is_replay(self, df: DataFrame, batch_id: int | None) -> bool:
        if batch_id is None or batch_id != self.last_batch():
            return False
        # Write to the noop sink because a stateful stream commits its state only when the batch is consumed.
        df.write.format("noop").mode("append").save()
        return True

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        parts = self._parts()
        part_number = int(parts[-1]["number"]) + 1 if parts else 0
        batch_tag = "" if batch_id is None else f"batch{batch_id}-"
        part_name = f"{part_number:010d}-{kind}-{batch_tag}{uuid.uuid4().hex[:8]}"
        writer = df.write
        if self.by_month:
            writer = df.withColumn("month", year_month("date")).write.partitionBy(
                "month"
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(join_path(self.path, part_name))

    def _parts(self) -> list[re.Match]:
        matches = (
            PART_NAME_PATTERN.fullmatch(name)
            for name in list_folder(self.spark, self.path)
        )
        return [match for match in matches if match]

    def _is_complete(self, part: re.Match) -> bool:
        return exists(self.spark, join_path(self.path, f"{part.string}/_SUCCESS"))

    def _live_parts(self) -> list[re.Match]:
        """Return the committed parts from the latest full snapshot onward, oldest first."""
        live_parts = []
        for part in filter(self._is_complete, reversed(self._parts())):
            live_parts.insert(0, part)
            if part["kind"] == "full":
                break
        return live_parts

    def _scan(
        self, parts: Sequence[re.Match], months: Collection[int] | None = None
    ) -> DataFrame:
        paths = [join_path(self.path, part.string) for part in parts]
        if self.by_month and months is not None:
            partition_names = {f"month={month}" for month in months}
            paths = [
                join_path(path, name)
                for path in paths
                for name in list_folder(self.spark, path)
                if name in partition_names
            ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

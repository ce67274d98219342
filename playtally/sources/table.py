"""Partitioned Parquet tables with exactly-once appends and partition overwrites."""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from playtally.operators.joins import join_null_safe
from playtally.operators.matching import anti_join_stored
from playtally.session import SKEW_SETTINGS, overriding, get_shuffle_partitions
from playtally.sources.storage import Storage, map_concurrently

# The partition column values, typed or as strings, that identify one partition.
PartitionValues = tuple

PARTITIONED_WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Partitioned writes have per-file overhead, so even small ones benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Commit ID prefix for streaming micro-batches.
BATCH_COMMIT_PREFIX = "trigger"

# Number of superseded versions to retain for in-flight readers.
KEPT_VERSIONS = 10

_WRITE_SHUFFLE_PARTITIONS = 2000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def batch_commit_id(batch_id: int) -> str:
    """Return the commit ID for a micro-batch."""
    return f"{BATCH_COMMIT_PREFIX}-{batch_id}"


def series_and_number(change: str) -> tuple[str, int]:
    """Split a commit ID like ``trigger-7`` into prefix and number, or return ``(change, 0)``."""
    match = re.fullmatch(r"(.+)-(\d{1,18})", change)
    return (match[1], int(match[2])) if match else (change, 0)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return _cast_to_schema(StructType.fromDDL(schema), spark.range(0).select()).limit(0)


def _cast_to_schema(schema: StructType, df: DataFrame) -> DataFrame:
    input_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source = f"`{field.name}`" if field.name in input_columns else "NULL"
        return f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` so that a small table partition gets one task and a skewed one gets many.

    Spark splits oversized shuffle partitions regardless of the table partitions they contain, so
    each split writes a file to all of them. To limit small files, start with many shuffle
    partitions and let AQE coalesce the small ones.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), _WRITE_SHUFFLE_PARTITIONS
    )
    return df.hint("rebalance", num_partitions, *partition_by)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Write a new partitioned Parquet table. The path must not exist."""
    with overriding(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
        writer = (
            repartition_for_write(df, partition_by)
            .sortWithinPartitions(*partition_by, *sort_by)
            .write
        )
        writer.partitionBy(*partition_by).parquet(path, compression="snappy")


class Table:
    """A single-writer partitioned Parquet table, readable by any Parquet reader.

    Each write is identified by a commit ID, ``change``. It is staged under ``_drafts``, committed
    by a single rename to ``_pending``, applied partition by partition and then logged under
    ``_applied``. The next writer completes interrupted commits and skips logged ones, so reruns
    are idempotent. IDs of the form ``PREFIX-NUMBER`` must arrive in increasing order, so only the
    latest needs a log entry. An overwritten partition from an earlier run is retained with the
    log entry of the commit that replaced it.

    Appends are safe for concurrent readers, but overwrites are not. Use ``VersionedTable`` for
    streams that overwrite data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._root = self.path
        self._fields = StructType.fromDDL(schema)
        self._folder_pattern = "/".join(f"{name}=*" for name in self.partition_by)
        self._storage = Storage(spark, self.path)

    def read(self, partitions: Iterable[PartitionValues] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others."""
        if partitions is None:
            paths = [self.path]
        else:
            paths = sorted(
                {f"{self.path}/{self._name(partition)}" for partition in partitions}
            )
        return self._scan(
            list(compress(paths, map_concurrently(self._storage.exists, paths)))
        )

    def folders_of(self, df: DataFrame) -> list[PartitionValues]:
        """Collect the distinct partition values in ``df``. The table layout bounds their count."""
        # Cast to string, as a bad clock can produce dates outside Python's supported range.
        string_cols = [col(name).cast("string") for name in self.partition_by]
        return list(
            map(
                tuple,
                df.select(*self.partition_by).distinct().select(string_cols).collect(),
            )
        )

    def stored_folders_of(self, df: DataFrame) -> list[PartitionValues]:
        """Like ``folders_of``, but limited to the table's existing top-level partitions.

        This stops bad timestamps from inflating the list and avoids scanning ``df`` when the
        table is empty.
        """
        top_col = self.partition_by[0]
        existing_values = [
            name.partition("=")[2]
            for name in self._storage.find(self._root, f"{top_col}=*")
        ]
        partition_value = coalesce(
            col(top_col).cast("string"), lit(_NULL_PARTITION_VALUE)
        )
        return (
            self.folders_of(df.filter(partition_value.isin(existing_values)))
            if existing_values
            else []
        )

    def has(self, change: str) -> bool:
        """Recover any interrupted commit, then return whether ``change`` has been applied."""
        self.recover()
        prefix, number = series_and_number(change)
        return number <= self.last_number(prefix)

    def last_number(self, prefix: str) -> int:
        """Return the latest applied commit number for ``prefix``, or -1 if there is none."""
        commit_ids = self._storage.find(f"{self.path}/_applied", f"{prefix}*")
        return max(
            (n for name, n in map(series_and_number, commit_ids) if name == prefix),
            default=-1,
        )

    def recover(self) -> None:
        """Finish applying any commit that an earlier run left pending."""
        for change in self._storage.find(f"{self.path}/_pending"):
            self._move_into_place(change)

    def append(self, df: DataFrame, change: str) -> None:
        """Append ``df`` as new files, leaving existing files untouched."""
        if not self.has(change):
            self._commit(df, change, "added")

    def insert_missing(self, df: DataFrame, change: str, keys: Sequence[str]) -> None:
        """Insert the rows of ``df`` whose ``keys`` do not yet exist in their partition."""
        if not self.has(change):
            partitions = self.stored_folders_of(df)
            self.append(
                anti_join_stored(df, self.read(partitions), keys) if partitions else df,
                change,
            )

    def replace(
        self, df: DataFrame, change: str, partitions: Iterable[PartitionValues] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and clear any others listed in ``partitions``."""
        if not self.has(change):
            self._commit(df, change, "rewritten", partitions)

    def merge(
        self, df: DataFrame, change: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` into its partitions by applying ``combine`` to existing and new rows."""
        if not self.has(change):
            existing_df = self.read(self.stored_folders_of(df))
            self.replace(combine(existing_df.unionByName(self._shaped(df))), change)

    def upsert(
        self,
        df: DataFrame,
        change: str,
        keys: Sequence[str],
        scope: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, replacing existing rows that match on ``keys``.

        If ``scope`` is given, all existing rows matching its keys are deleted, even those with no
        replacement. It must include the partition columns and every key in ``df``.
        """
        if not self.has(change):
            scope = df if scope is None else scope
            partitions = self.stored_folders_of(scope)
            unchanged_df = join_null_safe(
                self.read(partitions), scope.select(*keys), keys, "left_anti"
            )
            self.replace(unchanged_df.unionByName(self._shaped(df)), change, partitions)

    def withdraw(self, df: DataFrame, change: str, keys: Sequence[str]) -> None:
        """Delete rows that match ``df`` on ``keys`` by rewriting the partitions in ``df``."""
        self.upsert(create_empty_df(self.spark, self.schema), change, keys, scope=df)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._root)
        # Cap listing parallelism, or Spark would launch one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with overriding(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return reader.parquet(*paths).select(*self._fields.names)

    def _shaped(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with null."""
        return _cast_to_schema(self._fields, df)

    def _name(self, partition: PartitionValues) -> str:
        values = (
            _NULL_PARTITION_VALUE if value is None else value for value in partition
        )
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _commit(
        self,
        df: DataFrame,
        change: str,
        subdir: str,
        partitions: Iterable[PartitionValues] = (),
    ) -> None:
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        write_partitioned(
            self._shaped(df), f"{staging_dir}/{subdir}", self.partition_by, self.sort_by
        )
        partition_dirs = {
            f"{staging_dir}/{subdir}/{self._name(partition)}"
            for partition in partitions
        }
        map_concurrently(self._storage.make, partition_dirs)
        self._storage.move(staging_dir, f"{self.path}/_pending/{change}")
        for target_dir in self._move_into_place(change):
            self._storage.claim(target_dir)

        log_dir = f"{self.path}/_applied"
        prefix = series_and_number(change)[0]
        for commit_id in self._storage.find(log_dir, f"{prefix}-*"):
            if commit_id != change and series_and_number(commit_id)[0] == prefix:
                self._storage.discard(f"{log_dir}/{commit_id}")
        if not self._storage.exists(f"{log_dir}/{change}/replaced"):
            self._storage.claim(f"{log_dir}/{change}")

    def _move_into_place(self, change: str) -> list[str]:
        """Apply a pending commit idempotently and return the rewritten partition paths."""
        pending_dir = f"{self.path}/_pending/{change}"
        rewritten_dirs = self._place(pending_dir, change)
        self._storage.move(pending_dir, f"{self.path}/_applied/{change}")
        return rewritten_dirs

    def _place(self, pending_dir: str, change: str) -> list[str]:
        storage = self._storage

        def swap_partition(partition: str) -> str | None:
            staging_dir = f"{pending_dir}/rewritten/{partition}"
            target_dir = f"{self.path}/{partition}"
            if storage.exists(target_dir) and not storage.discard(target_dir):
                storage.move(target_dir, f"{pending_dir}/replaced/{partition}")
            if not storage.find(staging_dir):
                return None
            storage.move(staging_dir, target_dir)
            return target_dir

        storage.move_data(f"{pending_dir}/added", self.path)
        rewritten_dirs = map_concurrently(
            swap_partition,
            storage.find(f"{pending_dir}/rewritten", self._folder_pattern),
        )
        return list(filter(None, rewritten_dirs))


class SnapshotStore:
    """A dataset published as versioned full snapshots. Readers never see a partial snapshot."""

    KEPT_VERSIONS = KEPT_VERSIONS

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._storage = Storage(spark, self.path)

    def versions(self) -> list[int]:
        names = self._storage.find(self.path, "version-*")
        return sorted(int(name.removeprefix("version-")) for name in names)

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        versions = self.versions()
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(versions[-1]))

    def publish(self, df: DataFrame, version: int) -> None:
        """Publish ``df`` as a new snapshot, unless ``version`` already exists."""
        existing_versions = self.versions()
        if version in existing_versions:
            return
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        self._storage.move(staging_dir, self._folder(version))
        self._storage.claim(self._folder(version))
        for expired_version in existing_versions[: -self.KEPT_VERSIONS]:
            self._storage.discard(self._folder(expired_version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version}"

"""Versioned tables that support snapshot reads during streaming writes."""

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.storage import map_concurrently
from playtally.sources.table import (
    KEPT_VERSIONS,
    BATCH_COMMIT_PREFIX,
    PartitionValues,
    Table,
    series_and_number,
)

# The only commit allowed before the first micro-batch.
SEED_COMMIT_ID = "seed"


class VersionedTable(Table):
    """A ``Table`` whose commits add new partition versions instead of overwriting in place.

    ``read`` selects the versions committed at call time, giving a consistent snapshot as of one
    micro-batch. Superseded versions are retained for ``KEPT_VERSIONS`` more commits so that
    in-flight reads can finish. The versions are hidden from plain Parquet readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, path, schema, partition_by)
        self._root = f"{self.path}/_versions"
        self._superseded: deque[list[str]] = deque()

    def read(self, partitions: Iterable[PartitionValues] | None = None) -> DataFrame:
        committed_version = self.last_number(BATCH_COMMIT_PREFIX) + 1
        if not committed_version and not self._storage.exists(
            f"{self.path}/_applied/{SEED_COMMIT_ID}"
        ):
            return self._scan([])
        patterns = (
            [self._folder_pattern]
            if partitions is None
            else set(map(self._name, partitions))
        )
        active_paths = defaultdict(list)
        for partition, version, change_type, path in self._versions(patterns):
            if version <= committed_version:
                active_paths[partition] = (
                    [*active_paths[partition], path]
                    if change_type == "added"
                    else [path]
                )
        return self._scan([path for paths in active_paths.values() for path in paths])

    def _place(self, staging_dir: str, change: str) -> list[str]:
        version = 0 if change == SEED_COMMIT_ID else series_and_number(change)[1] + 1

        def publish_partition(staged_path: str) -> str:
            change_type, _, partition = staged_path.partition("/")
            path = f"{self._root}/{partition}/version={version}-{change_type}"
            self._storage.move(f"{staging_dir}/{staged_path}", path)
            return path

        rewritten_partitions = self._storage.find(
            f"{staging_dir}/rewritten", self._folder_pattern
        )
        self._superseded.append(
            [path for *_, path in self._versions(rewritten_partitions)]
        )
        if len(self._superseded) > KEPT_VERSIONS:
            map_concurrently(self._storage.discard, self._superseded.popleft())
        return map_concurrently(
            publish_partition,
            self._storage.find(staging_dir, f"*/{self._folder_pattern}"),
        )

    def _versions(self, partitions: Iterable[str]) -> list[tuple[str, int, str, str]]:
        """List (partition, version, change type, path) tuples, oldest first in each partition."""
        listings = map_concurrently(
            lambda name: self._storage.find(self._root, f"{name}/version=*"), partitions
        )
        versions = []
        for version_dir in (name for listing in listings for name in listing):
            partition, _, label = version_dir.rpartition("/version=")
            version, _, change_type = label.partition("-")
            versions.append(
                (partition, int(version), change_type, f"{self._root}/{version_dir}")
            )
        return sorted(versions)

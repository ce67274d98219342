"""Working folders in the shared location that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from playtally.session import SKEW_SETTINGS, get_unset_settings, overriding
from playtally.sources.storage import Storage

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def _make_unique_path(spark: SparkSession, label: str) -> str:
    return f"{get_shared_root(spark)}/playtally/{label}-{uuid.uuid4().hex}"


def make_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for job output that persists after the application exits."""
    path = _make_unique_path(spark, label)
    log.info("%s is stored in %s", label, path)
    return path


class ScratchScope:
    """Tracks the tables materialized in a ``scratch`` block until they are deleted."""

    def __init__(self):
        self.tables: list[tuple[DataFrame, Storage, str]] = []

    def keep_only(self, result_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        """Delete all tracked tables except the given ``materialize`` results; return the first."""
        tables, self.tables = self.tables, []
        for df, storage, path in tables:
            if any(df is retained_df for retained_df in (result_df, *other_dfs)):
                self.tables.append((df, storage, path))
            else:
                storage.discard(path)
        return result_df


_scratch: ContextVar[ScratchScope | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch() -> Iterator[ScratchScope]:
    """Track tables materialized in the block, so a loop can clean up earlier iterations.

    Remaining tables pass to the enclosing scope, if any, or persist until the application exits.
    """
    parent_scope = _scratch.get()
    scope = ScratchScope()
    token = _scratch.set(scope)
    try:
        yield scope
    finally:
        _scratch.reset(token)
        if parent_scope:
            parent_scope.tables += scope.tables


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary files on shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the table only if it is under the session's threshold
    and otherwise shuffles it with skew handling. The files are deleted on exit at the latest.
    """
    spark = rows.sparkSession
    path = _make_unique_path(spark, "step")
    with overriding(spark, get_unset_settings(spark, SKEW_SETTINGS)):
        rows.write.parquet(path)
    storage = Storage(spark, path)
    storage.claim(path)
    storage.discard_on_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    if scope := _scratch.get():
        scope.tables.append((materialized_df, storage, path))
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return them with a Row of the global aggregates in ``measures``."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *[expr.alias(name) for name, expr in measures.items()]
        ).first(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

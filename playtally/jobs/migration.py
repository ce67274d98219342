"""Migrate a streaming lake to a new path where it can also be backfilled and repaired."""

import uuid

from pyspark.sql import SparkSession

from playtally.schema import PARTITION_COLUMNS, LAKE_SCHEMA
from playtally.sources.lake import (
    MOVED_AT_MARKER,
    get_last_archived_batch_id,
    read_lake,
)
from playtally.sources.storage import Storage
from playtally.sources.table import Table, batch_commit_id
from playtally.streaming.archive import get_checkpoint_path

_HIDDEN_METADATA_DIR = "metadata-withheld"


def migrate_lake(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Copy a stopped stream's committed plays and checkpoint to ``target_path``.

    Spark's file sink tracks files by absolute path and hides untracked files from readers. The
    copy is a ``Table`` instead, so it is independent of the source path and exposes backfilled
    files. The stream resumes when started on ``target_path``. The source lake is not modified.

    The copy is committed under the last archived batch ID, so that batch is not archived again
    even if the checkpoint never recorded its completion. A rerun finishes an interrupted migration.
    """
    storage = Storage(spark, target_path)
    checkpoint_path = get_checkpoint_path(target_path)
    if storage.exists(f"{checkpoint_path}/metadata") and storage.exists(
        f"{target_path}/{MOVED_AT_MARKER}"
    ):
        return
    if storage.find(target_path) and not storage.exists(
        f"{target_path}/{MOVED_AT_MARKER}"
    ):
        raise FileExistsError(target_path)
    last_batch_id = get_last_archived_batch_id(spark, source_path)
    plays_df = read_lake(spark, source_path)
    if storage.settle(f"{target_path}/{MOVED_AT_MARKER}", str(last_batch_id)) != str(
        last_batch_id
    ):
        raise ValueError(
            f"{source_path} has grown since the move began; stop its stream and move anew"
        )

    # A stream cannot start from a checkpoint without metadata, so hide it until the final step.
    if not storage.exists(f"{checkpoint_path}/{_HIDDEN_METADATA_DIR}"):
        staging_path = f"{target_path}/_drafts/{uuid.uuid4().hex}"
        storage.copy_in(get_checkpoint_path(source_path), staging_path)
        storage.move(
            f"{staging_path}/metadata", f"{staging_path}/{_HIDDEN_METADATA_DIR}"
        )
        storage.move(staging_path, checkpoint_path)
    commit_id = batch_commit_id(last_batch_id) if last_batch_id >= 0 else "move"
    Table(spark, target_path, LAKE_SCHEMA, PARTITION_COLUMNS).append(
        plays_df, commit_id
    )
    if get_last_archived_batch_id(spark, source_path) != last_batch_id:
        raise ValueError(
            f"the stream of {source_path} is still running; stop it and move anew"
        )
    storage.move(
        f"{checkpoint_path}/{_HIDDEN_METADATA_DIR}", f"{checkpoint_path}/metadata"
    )

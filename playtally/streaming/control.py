"""Start, monitor and stop streaming queries."""

import logging
import threading
import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02

# How long a graceful shutdown waits for in-flight micro-batches.
_GRACE_SECONDS = 60


def supervise_queries(
    *query_factories: Callable[[], StreamingQuery], stop: threading.Event | None = None
) -> list[StreamingQuery]:
    """Run queries concurrently and block until all have terminated.

    If any query fails, the others are stopped and its error is raised. Setting ``stop`` lets each
    query finish its current micro-batch, while an interrupt stops them immediately. Either way,
    the next run resumes from their checkpoints.
    """
    stop = stop or threading.Event()
    queries: list[StreamingQuery] = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        while _check_active_queries(queries):
            if stop.wait(_POLL_SECONDS):
                _stop_between_triggers(queries)
                break
    finally:
        for query in queries:
            query.stop()
    return queries


def _check_active_queries(queries: list[StreamingQuery]) -> list[StreamingQuery]:
    """Return the active queries, raising the error of any that has failed."""
    active_queries = [query for query in queries if query.isActive]
    for query in queries:
        if query not in active_queries:
            query.awaitTermination()
    return active_queries


def _stop_between_triggers(queries: list[StreamingQuery]) -> None:
    def get_last_batch_id(query: StreamingQuery) -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    log.info("stopping once the current triggers are done")
    initial_batch_ids = {query.id: get_last_batch_id(query) for query in queries}
    deadline = time.monotonic() + _GRACE_SECONDS
    while (
        active_queries := _check_active_queries(queries)
    ) and time.monotonic() < deadline:
        for query in active_queries:
            if (
                not query.status["isTriggerActive"]
                or get_last_batch_id(query) != initial_batch_ids[query.id]
            ):
                query.stop()
        time.sleep(_POLL_SECONDS)

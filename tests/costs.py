"""Measure the rows a job reads and shuffles using the metrics of its executed plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

# A plan node's ID, description and metric values by name.
PlanNode = tuple[int, str, dict[str, int]]


def get_executed_plan_nodes(df: DataFrame) -> list[PlanNode]:
    """Return the executed plan nodes of a collected ``df``, including cached plans it read."""

    def walk(node) -> Iterator[PlanNode]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            metrics = node.metrics()
            children = node.children()
            names = filter(metrics.contains, ["numOutputRows", "shuffleRecordsWritten"])
            values = {name: metrics.apply(name).value() for name in names}
            yield node.id(), node.simpleString(100), values
            if node.nodeName() == "InMemoryTableScan":
                yield from walk(node.relation().cachedPlan())
            for i in range(children.size()):
                yield from walk(children.apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def recording_writes() -> Iterator[list[PlanNode]]:
    """Record the plan nodes of every DataFrame written to Parquet within the context."""
    nodes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        df = writer._df.select("*")
        df._jdf.collectAsList()
        nodes.extend(get_executed_plan_nodes(df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield nodes


@contextmanager
def recording_results(rows: DataFrame) -> Iterator[list[PlanNode]]:
    """Record the plan nodes of each collect or count on ``type(rows)`` within the context."""
    nodes, original_collect = [], type(rows).collect

    def collect_spy(df):
        collected = original_collect(df)
        nodes.extend(get_executed_plan_nodes(df))
        return collected

    def count_spy(df):
        return collect_spy(df.groupBy().count())[0][0]

    with patch.multiple(type(rows), collect=collect_spy, count=count_spy):
        yield nodes


def total(steps: list[PlanNode], pattern: str, metric: str = "numOutputRows") -> int:
    """Sum ``metric`` over the distinct plan nodes whose description starts with ``pattern``."""
    by_node = {
        node_id: values[metric]
        for node_id, description, values in steps
        if re.match(pattern, description)
    }
    return sum(by_node.values())

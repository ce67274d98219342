"""Group documents into connected components using union-find."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from playtally.llm.batches import map_partition_rows
from playtally.operators.graphs import connected_components
from playtally.operators.lookup import Stored, store

EDGE_SCHEMA = "doc_id long, root long"


class UnionFind:
    """Disjoint sets of ids, each rooted at its smallest id."""

    def __init__(self, edges: Iterable[tuple[int, int]] = ()):
        self._parent: dict[int, int] = {}
        for left, right in edges:
            self.union(left, right)

    def find(self, node: int) -> int:
        root = node
        while root in self._parent:
            root = self._parent[root]
        while node != root:
            self._parent[node], node = root, self._parent[node]
        return root

    def union(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parent[max_root] = min_root

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield an (id, root) pair for every non-root id."""
        return ((node, self.find(node)) for node in list(self._parent))


def find_connected_components(edges: DataFrame) -> Stored:
    """Map each non-root ``doc_id`` to the smallest id in its connected component.

    ``edges`` must match ``EDGE_SCHEMA``. If the stored edges fit in one task, run union-find on a
    single partition. Otherwise use distributed star contraction, whose iteration count is
    logarithmic in the path length.
    """
    stored = store(edges)
    if stored.small:
        return store(
            map_partition_rows(
                stored.rows.coalesce(1),
                lambda rows: UnionFind(rows).links(),
                EDGE_SCHEMA,
            )
        )
    return store(connected_components(stored.rows).toDF("doc_id", "root"))

"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The index is a materialized table. Its cells are laid out contiguously and split into shards of
bounded size, so a skewed cell spans many shards. Each query probes its nearest cells and is routed
only to the shards that contain them, where candidates are reranked by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from playtally.llm.batches import map_partition_rows
from playtally.llm.quantiser import (
    ProductQuantiser,
    l2_normalise,
    l2_norms,
    rescale_vectors,
)
from playtally.operators.lookup import join_lookup, store
from playtally.operators.ranking import desc_with_tie_breaks, top_n_per_group
from playtally.session import get_shuffle_partitions
from playtally.sources.workspace import materialize

_ROWS_PER_CELL = 32
_MAX_CENTROIDS = 1024
_QUERIES_PER_BLOCK = 8192
_QUERY_BATCH_SIZE = 512
_CALIBRATION_QUERIES = 200
# Matrix multiplication may round equal cosines differently, but by far less than this tolerance.
_ROUNDING_TOLERANCE = 1e-9

_ASSIGNMENT_SCHEMA = "vec_id long, embedding array<double>, cell long"
_ENTRY_SCHEMA = "shard long, cell long, vec_id long, embedding array<double>"
_PROBE_SCHEMA = "shard long, query_id long, embedding array<double>, cells array<int>"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """The index ``entries``, row counts per cell, and cells to probe per query (``depth``)."""

    entries: DataFrame
    quantiser: ProductQuantiser | None
    dimension: int
    cell_rows: np.ndarray
    shard_rows: int
    depth: int


def build_index(
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    shard_rows: int = 4096,
) -> MultiIndex:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A valid row has an id and a finite, non-zero vector of the most common dimension with no null
    elements. Other columns are ignored. The codebooks are fitted on at most ``sample_rows``
    distinct vectors. A brute-force search on held-out vectors then calibrates the number of cells
    to probe to reach the target ``recall`` at ``k``.
    """
    if not 0 < recall <= 1 or min(k, sample_rows, shard_rows) < 1:
        raise ValueError(
            "recall must be above 0 and at most 1, and the sizes at least 1"
        )
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "dimension").first()
    if most_common is None:
        empty_entries = vectors.sparkSession.createDataFrame([], _ENTRY_SCHEMA)
        return MultiIndex(empty_entries, None, 0, np.zeros(0, np.int64), shard_rows, 0)
    dimension, n_rows = most_common
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimension
    )

    # Hold out the calibration queries: training vectors lie unusually close to the centroids and
    # would underestimate the probe count.
    sample = _sample_vectors(valid_vectors, n_rows, sample_rows + _CALIBRATION_QUERIES)
    n_held_out = min(_CALIBRATION_QUERIES, sample.num_rows // 2)
    held_out = sample.slice(0, n_held_out)
    train_sample = sample.slice(n_held_out, sample_rows)
    n_centroids = min(ceil(sqrt(n_rows / _ROWS_PER_CELL)), _MAX_CENTROIDS)
    quantiser = ProductQuantiser(_to_matrix(train_sample["embedding"]), n_centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = quantiser.cells(_to_matrix(batch["embedding"]))
            yield batch.append_column("cell", pa.array(cells))

    assignments = materialize(
        valid_vectors.mapInArrow(assign_cells, _ASSIGNMENT_SCHEMA)
    )
    counts = assignments.groupBy("cell").count().toArrow()
    cell_rows = np.zeros(quantiser.n_cells, np.int64)
    cell_rows[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    entries = _assign_shards(assignments, cell_rows, shard_rows)
    index = MultiIndex(
        entries, quantiser, dimension, cell_rows, shard_rows, quantiser.n_cells
    )
    return replace(index, depth=_calibrate_probe_count(index, held_out, k, recall))


def find_nearest_neighbours(
    index: MultiIndex, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid row of ``queries``.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine
    similarity of the original vectors in double precision. Ties go to the smaller id. Entries with
    the query's own id are excluded, and extra cells are probed until there are ``k`` candidates or
    the index is exhausted. Rows that share an id are deduplicated, keeping the highest score.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if index.quantiser is None:
        return queries.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA)
    queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == index.dimension)
        .distinct()
    )
    quantiser, depth = index.quantiser, index.depth
    cell_rows = index.cell_rows
    shard_rows = index.shard_rows

    def route_queries(rows: Iterator[tuple]) -> Iterator[tuple]:
        sizes = cell_rows.tolist()
        ends = np.cumsum(cell_rows).tolist()
        for query_id, vector in rows:
            first_dists, second_dists = quantiser.distances(
                rescale_vectors(np.array([vector]))
            )
            cells_by_shard, n_probed, n_candidates = {}, 0, 0
            for cell in filter(
                sizes.__getitem__, quantiser.traverse(first_dists[0], second_dists[0])
            ):
                start = ends[cell] - sizes[cell]
                for shard in range(
                    start // shard_rows, (ends[cell] - 1) // shard_rows + 1
                ):
                    cells_by_shard.setdefault(shard, []).append(cell)
                n_probed = n_probed + 1
                n_candidates = n_candidates + sizes[cell]
                if n_probed >= max(depth, k + 1) and n_candidates > k:
                    break
            yield from (
                (shard, query_id, vector, cells)
                for shard, cells in cells_by_shard.items()
            )

    # Queries are small but expensive to route, so balance partitions by row count, not byte size.
    repartitioned = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id"
    )
    neighbours = _search_shards(
        index.entries,
        map_partition_rows(repartitioned, route_queries, _PROBE_SCHEMA),
        k,
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so one check on the largest magnitude rejects both.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    return df.dropna().filter(no_nulls & (max_abs > 0) & (max_abs < float("inf")))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return rescale_vectors(list_array.flatten().to_numpy().reshape(len(list_array), -1))


def _sample_vectors(df: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample between one and ``size`` distinct vectors, ordered by a hash of their values."""
    bucket = pmod(xxhash64("vec_id"), lit(n_rows))
    distinct = (
        df.filter(bucket < size)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"))
    )
    sample = distinct.orderBy(xxhash64("embedding")).limit(size).toArrow()
    return (
        sample
        if sample.num_rows
        else df.orderBy("vec_id", "embedding").limit(1).toArrow()
    )


def _assign_shards(
    assignments: DataFrame, cell_rows: np.ndarray, shard_rows: int
) -> DataFrame:
    """Hash-distribute each cell's rows across the shards that it spans.

    The layout table has at most about a million rows, one per cell, so it is safe to broadcast.
    """
    cells = np.flatnonzero(cell_rows)
    starts = np.cumsum(cell_rows) - cell_rows
    layout = pa.table({"cell": cells, "start": starts[cells], "size": cell_rows[cells]})
    offset = col("start") + pmod(xxhash64("vec_id"), col("size"))
    return assignments.join(
        broadcast(assignments.sparkSession.createDataFrame(layout)), "cell"
    ).select(floor(offset / shard_rows).alias("shard"), "cell", "vec_id", "embedding")


def _calibrate_probe_count(
    index: MultiIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Return how many non-empty cells ``queries`` must probe to reach ``recall`` at ``k``."""
    spark = index.entries.sparkSession
    n_shards = ceil(index.cell_rows.sum() / index.shard_rows)
    vectors = dict(zip(queries["vec_id"].to_pylist(), queries["embedding"].to_pylist()))

    def route_to_all_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (shard, *query, None) for (shard,) in shards for query in vectors.items()
        )

    probes = map_partition_rows(
        spark.range(n_shards), route_to_all_shards, _PROBE_SCHEMA
    )
    ground_truth = _search_shards(index.entries, probes, k).groupBy("query_id")
    probe_counts = []
    for query_id, cells in ground_truth.agg(collect_list("cell")).collect():
        first_dists, second_dists = index.quantiser.distances(
            rescale_vectors(np.array([vectors[query_id]]))
        )
        cell_dists = np.add.outer(first_dists[0], second_dists[0]).ravel()
        non_empty_dists = cell_dists[index.cell_rows > 0]
        probe_counts += [
            np.count_nonzero(non_empty_dists <= cell_dists[cell]) for cell in cells
        ]
    return (
        int(np.quantile(probe_counts, recall, method="higher"))
        if probe_counts
        else index.depth
    )


def _search_shards(entries: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Rerank candidates per shard and query block, then merge into the top ``k`` per query."""
    probes = materialize(probes)
    n_blocks = F.ceil(count("*") / _QUERIES_PER_BLOCK).alias("blocks")
    block_counts = store(probes.groupBy("shard").agg(n_blocks))
    salt = pmod(xxhash64("query_id"), "blocks")
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    entries = join_lookup(entries, block_counts, ["shard"]).withColumn(
        "block", all_salts
    )
    probes = join_lookup(
        probes, block_counts, ["shard"], spread=["query_id"]
    ).withColumn("block", salt)

    def rerank_block(shard: pa.Table, block_probes: pa.Table) -> pa.Table:
        rows = (
            list(_rerank(shard, block_probes, k))
            if shard.num_rows and block_probes.num_rows
            else []
        )
        fields = {
            "query_id": "int64",
            "vec_id": "int64",
            "cell": "int64",
            "score": "double",
        }
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields.items())))

    candidates = (
        entries.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(probes.drop("blocks").groupBy("shard", "block"))
        .applyInArrow(
            rerank_block, "query_id long, vec_id long, cell long, score double"
        )
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), max_by("cell", "score").alias("cell"))
    )
    return top_n_per_group(
        candidates, ["query_id"], desc_with_tie_breaks("score", "vec_id"), k
    )


def _rerank(shard: pa.Table, probes: pa.Table, k: int) -> Iterator[tuple]:
    """Yield the top ``k`` entries in each probe's ``cells``, or in the whole shard if null."""
    shard = shard.sort_by("cell")
    ids = shard["vec_id"].to_numpy()
    cells = shard["cell"].to_numpy()
    vectors = _to_matrix(shard["embedding"])
    norms = l2_norms(vectors)
    unit_vectors = l2_normalise(vectors)
    for batch in probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries = _to_matrix(batch["embedding"])
        approx_cosines = _approximate_cosines(
            l2_normalise(queries), batch["cells"], unit_vectors, cells
        )
        for query_id, query, query_norm, cosines in zip(
            batch["query_id"].to_pylist(), queries, l2_norms(queries), approx_cosines
        ):
            cosines[ids == query_id] = -np.inf
            candidates = _select_candidates(cosines, ids, k)
            scores = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * query_norm
            )
            order = np.lexsort((ids[candidates], -scores))
            first_per_id = np.sort(
                np.unique(ids[candidates][order], return_index=True)[1]
            )
            for i in order[first_per_id[:k]]:
                yield query_id, ids[candidates[i]], cells[candidates[i]], scores[i]


def _approximate_cosines(
    queries: np.ndarray,
    probe_cells: pa.ListArray,
    entries: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return a query-by-entry cosine similarity matrix, with ``-inf`` for unprobed cells."""
    if probe_cells.null_count:
        return queries @ entries.T
    shard_cells, starts, sizes = np.unique(cells, return_index=True, return_counts=True)
    probe_mask = np.zeros((len(shard_cells), len(queries)), bool)
    query_indices = np.repeat(
        np.arange(len(queries)), probe_cells.value_lengths().to_numpy()
    )
    # A cell that barely overlaps this shard may have had no rows hashed to it.
    flat_cells = probe_cells.flatten().to_numpy()
    in_shard = np.isin(flat_cells, shard_cells)
    probe_mask[
        np.searchsorted(shard_cells, flat_cells[in_shard]), query_indices[in_shard]
    ] = True
    cosines = np.full((len(queries), len(entries)), -np.inf)
    for query_mask, start, end in zip(probe_mask, starts, starts + sizes):
        cosines[query_mask, start:end] = queries[query_mask] @ entries[start:end].T
    return cosines


def _select_candidates(cosines: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return indices of entries that may be in the top ``k`` distinct ids, given rounding error."""
    top_n = k
    while top_n < len(cosines):
        threshold = np.partition(cosines, -top_n)[-top_n]
        candidates = np.flatnonzero(cosines > threshold - _ROUNDING_TOLERANCE)
        if threshold == -np.inf or len(set(ids[candidates].tolist())) >= k:
            return candidates
        top_n *= 4
    return np.flatnonzero(cosines > -np.inf)

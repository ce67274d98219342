"""Group near-duplicate documents: SuperMinHash, LSH banding, verification and union-find.

Documents whose signatures match in a band share a bucket. Every pair in a bucket is eventually
connected, compared, or proven too dissimilar, without expanding any bucket into pairs:

1. Identical shingle sets are linked by fingerprint and deduplicated to one representative.
2. Each document is compared with its anchor: the one that most often has the minimum id in its
   buckets. This connects typical duplicate groups of any size with linear work.
3. Buckets containing most of the same large group are merged, so its documents appear once each.
   Buckets that still span several groups are unresolved. Oversized ones are pruned of documents
   with too many shingles unique to their group, which clears buckets caused by boilerplate.
4. The rest are split into blocks, and each pair of blocks sharing a bucket is compared as a tile.

A tile has bounded size, is verified on full shingle sets, and returns only a spanning forest. Only
the last step can be quadratic, when many documents are all just below the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from playtally.llm.batches import chunk_by_size, map_partition_rows, map_texts
from playtally.llm.superminhash import hash_bands, hash_shingles, compute_signatures
from playtally.llm.tables import pack_rows, unpack_rows
from playtally.llm.union_find import EDGE_SCHEMA, UnionFind, find_connected_components
from playtally.operators.lookup import Stored, join_lookup, store
from playtally.sources.workspace import materialize, scratch

# Overhead added to each document's shingle count, which also bounds the documents per block.
_DOCUMENT_WEIGHT = 250
_BATCH_BYTES = 1 << 20
# Enough shingles to fill a few batches per task.
_SHINGLES_PER_TASK = 500_000
# A batch's distinct shingles, and the minimum and maximum id of the groups containing each one.
_ENTRY_COLUMNS = "vocabulary", "first", "last"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``min_percent``.

    With the default ``bands`` and ``band_size``, about 3 in a million pairs at exactly 80 percent
    share no bucket, and 2 in a billion at 85. The last two settings only affect performance:
    ``crowd`` is the document count above which a bucket is oversized, and ``block_shingles`` is
    the target number of shingles per block.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_size: int = 6
    crowd: int = 64
    block_shingles: int = 100_000

    def __post_init__(self):
        sizes = self.shingle_words, self.bands, self.band_size, self.block_shingles
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "min_percent must be from 1 to 100, and all sizes at least 1"
            )
        if (1 - (self.min_percent / 100) ** self.band_size) ** self.bands > 0.01:
            raise ValueError(
                "these bands would miss over 1 % of the links at min_percent"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are compared on the distinct shingles of their full ``text``; see ``hash_shingles``.
    ``component_id`` is the minimum integer id in the connected component, and that document is
    kept. A text without words has no shingles and is never linked. A row without an id is not
    linked either, has no component, and is kept. Rows that share an id are treated as one
    document, which can be linked through any of its texts. Other columns are ignored.
    """
    sketches = _compute_sketches(docs, similarity)
    components = _find_components(docs, sketches, similarity)
    return join_lookup(sketches, components, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are also deduplicated.
    """
    sketches = _compute_sketches(docs, similarity)
    keys = ["doc_id", "text_hash"]
    packed = pack_rows(docs, _doc_id(), xxhash64("text").alias("text_hash"))
    retained = join_lookup(
        packed, _find_components(docs, sketches, similarity), ["doc_id"], "left_anti"
    )
    duplicate_keys = store(
        sketches.groupBy(*keys).count().where("count > 1").select(*keys)
    )
    if not duplicate_keys.rows.isEmpty():
        deduplicated = join_lookup(
            retained, duplicate_keys, keys, "left_semi"
        ).dropDuplicates(keys)
        retained = join_lookup(retained, duplicate_keys, keys, "left_anti").unionByName(
            deduplicated
        )
    return unpack_rows(retained)


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> Iterator[tuple]:
        shingle_sets = [hash_shingles(text, similarity.shingle_words) for text in texts]
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_size
        )
        return zip(
            map(len, shingle_sets),
            map(xxh3_128_digest, shingle_sets),
            hash_bands(signatures, similarity.bands),
        )

    schema = "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>"
    sketches = docs.select(
        _doc_id(),
        xxhash64("text").alias("text_hash"),
        map_texts(col("text"), lambda: sketch_batch, schema).alias("sketch"),
    )
    return materialize(sketches.select("doc_id", "text_hash", "sketch.*"))


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> Stored:
    """Map each ``doc_id`` to its component's minimum id (``root``), omitting the roots."""
    with scratch() as scope:
        components = find_connected_components(_links(docs, sketches, similarity))
        scope.keep_only(components.rows)
    return components


def _links(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect every group; see the module docstring for steps."""
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    shared_fingerprints = _find_shared_keys(valid_sketches, "fingerprint", "doc_id")
    joined = join_lookup(
        valid_sketches, shared_fingerprints, ["fingerprint"], "left", spread=["doc_id"]
    )
    exact_edges = joined.where("doc_id > first").select(
        "doc_id", col("first").alias("root")
    )
    entries = joined.where("first IS NULL OR doc_id = first").select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = _LshBuckets(entries, similarity)
    candidates = buckets.members.within(
        buckets.members.rows.select("doc_id").distinct()
    )
    texts = join_lookup(
        docs.select(_doc_id(), "text"), candidates, ["doc_id"], "left_semi"
    )
    texts = materialize(texts.dropna().distinct())

    components = find_connected_components(
        _verify(buckets.first_seats(), texts, similarity)
    )
    unresolved = buckets.contested(components, texts)
    edges = exact_edges.union(components.rows)
    if unresolved.isEmpty():
        return edges
    return edges.union(_verify(buckets.last_seats(unresolved), texts, similarity))


def _find_shared_keys(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Find the ``key`` values that have more than one distinct ``id_col`` value.

    Each has its minimum id (``first``), row count (``rows``) and minimum set size (``smallest``).
    """
    key_stats = df.groupBy(key).agg(
        F.min(id_col).alias("first"),
        F.max(id_col).alias("last"),
        F.count("*").alias("rows"),
        F.min("n_shingles").alias("smallest"),
    )
    return key_stats.where("first < last").drop("last")


class _LshBuckets:
    """Tracks the ``members`` of multi-document LSH buckets and assigns them to comparison tiles."""

    def __init__(self, entries: DataFrame, similarity: SimilarityConfig):
        shared_buckets = _find_shared_keys(entries, "bucket", "doc_id").select(
            "bucket", "first"
        )
        self.members = store(
            join_lookup(
                entries, shared_buckets, ["bucket"], spread=["doc_id"]
            ).distinct()
        )
        self.similarity = similarity

    def first_seats(self) -> Stored:
        """Assign each document to a tile with its anchor, its buckets' most common minimum id."""
        anchors = (
            self.members.rows.where("doc_id > first")
            .repartition("doc_id")
            .groupBy("doc_id", "first")
            .agg(F.count("*").alias("bands"), F.max("n_shingles").alias("n_shingles"))
            .groupBy("doc_id")
            .agg(
                F.min(struct(-col("bands"), "first"))["first"].alias("anchor"),
                F.max("n_shingles").alias("n_shingles"),
            )
        )
        assignments = self._in_blocks(anchors).select(
            xxhash64("anchor", "block").alias("tile"),
            explode(array("anchor", "doc_id")).alias("doc_id"),
        )
        return self.members.within(
            assignments.distinct().withColumn("group", col("doc_id"))
        )

    def contested(self, components: Stored, texts: DataFrame) -> DataFrame:
        """Return unresolved bucket members, pruning from oversized buckets any that add no edge."""
        labelled = join_lookup(self.members.rows, components, ["doc_id"], "left")
        labelled = labelled.withColumn("group", coalesce("root", "doc_id"))
        members = self._open(self._merged(labelled, components))
        is_oversized = col("rows") > self.similarity.crowd
        oversized = members.where(is_oversized)
        if oversized.isEmpty():
            return members
        doc_groups = self.members.within(oversized.select("doc_id", "group").distinct())
        sizes = oversized.select("doc_id", "n_shingles").distinct()
        (total_shingles,) = sizes.agg(F.sum("n_shingles")).first()
        overlaps = _filter_by_shingle_overlap(
            join_lookup(texts, doc_groups, ["doc_id"]), total_shingles, self.similarity
        )
        # Jaccard upper bound: assume all shared shingles are in the bucket's smallest set.
        min_union_size = col("n_shingles") + col("smallest") - col("shared")
        candidates = join_lookup(oversized, overlaps, ["doc_id", "n_shingles"]).where(
            100 * col("shared") >= self.similarity.min_percent * min_union_size
        )
        return self._open(
            members.where(~is_oversized).union(candidates.select(*members.columns))
        )

    def last_seats(self, unresolved: DataFrame) -> Stored:
        """Assign unresolved members to tiles so every cross-group pair in a bucket shares a tile.

        A large group gets dedicated blocks, which need not be compared with each other. Other
        documents are keyed by the minimum group id in their buckets, so that neighbours mostly
        share a block.
        """
        docs = unresolved.groupBy("doc_id", "group").agg(
            F.min("first").alias("first"), F.max("n_shingles").alias("n_shingles")
        )
        is_large_group = col("blocks") > 1
        anchor = xxhash64(
            is_large_group, when(is_large_group, col("group")).otherwise(col("first"))
        )
        anchored = self._with_blocks(docs, "group").select(
            "doc_id",
            "n_shingles",
            is_large_group.alias("apart"),
            anchor.alias("anchor"),
        )
        doc_blocks = self._in_blocks(anchored).drop("n_shingles")
        member_blocks = join_lookup(
            unresolved.select("bucket", "doc_id", "group"), doc_blocks, ["doc_id"]
        )
        anchors = member_blocks.select(
            "bucket", col("anchor").alias("other"), col("blocks").alias("other_blocks")
        )
        comparisons = (
            join_lookup(
                member_blocks,
                self.members.within(anchors.distinct()),
                ["bucket"],
                spread=["doc_id"],
            )
            .where("NOT apart OR other != anchor")
            .drop("bucket")
            .distinct()
            .withColumn(
                "other_block", explode(sequence(lit(0), col("other_blocks") - 1))
            )
        )
        block_keys = xxhash64("anchor", "block"), xxhash64("other", "other_block")
        tile = xxhash64(least(*block_keys), greatest(*block_keys))
        return store(comparisons.select(tile.alias("tile"), "doc_id", "group"))

    def _merged(self, members: DataFrame, components: Stored) -> DataFrame:
        """Return ``members`` after merging the buckets that contain most of the same large group.

        Near-duplicates share a bucket in every band, and a few documents from other groups can
        leave all of these unresolved. Merging loses no candidate pairs, and at most doubles the
        number of duplicates that such a document is compared with.
        """
        group_sizes = (
            components.rows.groupBy("root").agg(F.count("*") + 1).toDF("group", "size")
        )
        member_counts = members.groupBy("bucket", "group").count()
        member_counts = member_counts.where(col("count") > self.similarity.crowd)
        bucket_mapping = store(
            join_lookup(
                member_counts,
                components.within(group_sizes),
                ["group"],
                spread=["bucket"],
            )
            .where("2 * count > size")
            .groupBy("bucket")
            .agg(xxhash64(F.max(struct("size", "group"))).alias("merged"))
        )
        if bucket_mapping.rows.isEmpty():
            return members
        remapped = join_lookup(
            members, bucket_mapping, ["bucket"], "left", spread=["doc_id"]
        )
        bucket = coalesce("merged", "bucket").alias("bucket")
        return materialize(
            remapped.select(bucket, "doc_id", "n_shingles", "group").distinct()
        )

    def _open(self, members: DataFrame) -> DataFrame:
        """Return the members of unresolved buckets, i.e. those that span several groups."""
        members = members.select("bucket", "doc_id", "n_shingles", "group")
        unresolved_buckets = self.members.within(
            _find_shared_keys(members, "bucket", "group")
        )
        return materialize(
            join_lookup(members, unresolved_buckets, ["bucket"], spread=["doc_id"])
        )

    def _with_blocks(self, docs: DataFrame, key: str) -> DataFrame:
        """Add the number of ``blocks`` needed for the documents of each ``key``."""
        weight = F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)
        num_blocks = least(ceil(weight / self.similarity.block_shingles), F.count("*"))
        multi_block_keys = (
            docs.groupBy(key).agg(num_blocks.alias("blocks")).where("blocks > 1")
        )
        joined = join_lookup(
            docs,
            self.members.within(multi_block_keys),
            [key],
            "left",
            spread=["doc_id"],
        )
        return joined.fillna({"blocks": 1})

    def _in_blocks(self, docs: DataFrame) -> DataFrame:
        """Hash-partition each ``anchor``'s documents into ``blocks``, adding a ``block`` index."""
        block = pmod(xxhash64("doc_id"), "blocks")
        return self._with_blocks(docs, "anchor").withColumn("block", block)


def _filter_by_shingle_overlap(
    docs: DataFrame, total_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Keep documents with enough shingles ``shared`` with other groups to reach the threshold.

    The input documents overlap heavily, so each task dictionary-encodes them in batches with a
    common vocabulary, and a shingle is looked up once per batch instead of once per document. This
    only saves work if the batches are full, so the documents are first repartitioned according to
    ``total_shingles``, regardless of the input partitioning.
    """
    num_partitions = total_shingles // _SHINGLES_PER_TASK + 1
    num_ranges = max(num_partitions, docs.sparkSession.sparkContext.defaultParallelism)

    def pack_batches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in chunk_by_size(rows, lambda row: len(row[-1]), _BATCH_BYTES):
            doc_ids, groups, texts = zip(*batch)
            shingle_sets = [
                hash_shingles(text, similarity.shingle_words) for text in texts
            ]
            sizes = list(map(len, shingle_sets))
            vocabulary, codes = np.unique(
                np.concatenate(shingle_sets), return_inverse=True
            )
            groups_by_shingle = pd.Series(np.repeat(groups, sizes)).groupby(codes)
            entries = (
                vocabulary.view(np.int64),
                groups_by_shingle.min().values,
                groups_by_shingle.max().values,
            )
            yield doc_ids, sizes, codes, *entries, _split_hash_ranges(
                vocabulary, num_ranges
            )

    def count_shared(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, sizes, codes, vocabulary, shared in rows:
            doc_indices = np.repeat(np.arange(len(sizes)), sizes)[
                np.isin(vocabulary, shared)[codes]
            ]
            for doc_id, size, count in zip(doc_ids, sizes, np.bincount(doc_indices)):
                if 100 * count >= similarity.min_percent * size:
                    yield doc_id, size, count

    fields = "doc_ids", "sizes", "codes", *_ENTRY_COLUMNS
    batch_schema = ", ".join(
        [*(f"{field} array<long>" for field in fields), "cuts array<array<int>>"]
    )
    rows = docs.select("doc_id", "group", col("text").cast("binary"))
    rows = rows.repartition(num_partitions).sortWithinPartitions("group")
    packed = map_partition_rows(rows, pack_batches, batch_schema, rows_at_once=1)
    batches = materialize(packed.withColumn("batch", monotonically_increasing_id()))
    postings = store(_find_shared_shingles(batches))
    shared_by_batch = postings.rows.groupBy("batch").agg(
        collect_list("shingle").alias("shared")
    )
    joined = join_lookup(batches, postings.within(shared_by_batch), ["batch"]).select(
        *fields[:4], "shared"
    )
    output_schema = "doc_id long, n_shingles long, shared long"
    return map_partition_rows(joined, count_shared, output_schema, rows_at_once=1)


def _split_hash_ranges(vocabulary: np.ndarray, num_ranges: int) -> list[list[int]]:
    """Split a sorted vocabulary into equal-width hash ranges, each as ``[id, start, length]``."""
    range_ids = ((vocabulary >> 32) * num_ranges >> 32).view(np.int64)
    return np.column_stack(
        np.unique(range_ids, return_index=True, return_counts=True)
    ).tolist()


def _find_shared_shingles(batches: DataFrame) -> DataFrame:
    """Return each ``shingle`` that occurs in several groups, once per ``batch`` containing it.

    Apart from boilerplate, most shingles are unique to one document. Vocabularies are therefore
    shuffled as array slices keyed by hash range, and only shared shingles are expanded into rows.
    """

    def find_shared(slices: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(slices[name]) for name in _ENTRY_COLUMNS}
        )
        bounds = entries.group_by("vocabulary", use_threads=False)
        bounds = bounds.aggregate([("first", "min"), ("last", "max")])
        shared = bounds["vocabulary"].filter(
            pc.less(bounds["first_min"], bounds["last_max"])
        )
        batch_ids = slices["batch"].take(pc.list_parent_indices(slices["vocabulary"]))
        postings = pa.table({"batch": batch_ids, "shingle": entries["vocabulary"]})
        return postings.filter(pc.is_in(postings["shingle"], shared))

    def slice_entries(hash_range: Column) -> Column:
        entries = [
            F.slice(name, hash_range[1] + 1, hash_range[2]).alias(name)
            for name in _ENTRY_COLUMNS
        ]
        return struct(hash_range[0].alias("range"), *entries)

    slices = batches.select("batch", inline(transform("cuts", slice_entries)))
    return slices.groupBy("range").applyInArrow(find_shared, "batch long, shingle long")


def _verify(seats: Stored, texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (``EDGE_SCHEMA``) between groups with similar documents in the same ``tile``.

    ``seats`` holds the document-to-tile assignments.
    """

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0)):
            _, groups, tile_texts = zip(*tile)
            if min(groups) < max(groups):
                shingle_sets = [
                    hash_shingles(text, similarity.shingle_words) for text in tile_texts
                ]
                yield from _union_similar_sets(
                    np.array(groups), shingle_sets, similarity.min_percent
                ).links()

    if seats.small:
        joined = join_lookup(texts, seats, ["doc_id"])
    else:
        # A very large group's anchor appears in all of its tiles, so salt the join to avoid skew.
        joined = join_lookup(
            seats.rows, Stored(texts, small=False), ["doc_id"], spread=["tile"]
        )
    tiles = joined.select("tile", "group", col("text").cast("binary")).repartition(
        "tile"
    )
    return map_partition_rows(
        tiles.sortWithinPartitions("tile", "group"), verify_partition, EDGE_SCHEMA
    )


def _union_similar_sets(
    groups: np.ndarray, shingle_sets: list[np.ndarray], min_percent: int
) -> UnionFind:
    """Compare each set with the whole tile and union matching groups, stopping if one remains."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    groups = groups[sizes > 0]
    sizes = sizes[sizes > 0]
    offsets = np.cumsum(sizes) - sizes
    unique_groups, counts = np.unique(groups, return_counts=True)
    forest = UnionFind()
    if len(unique_groups) < 2:
        return forest
    # Skip the largest group: every cross-group edge has an endpoint outside it.
    for index in np.flatnonzero(groups != unique_groups[counts.argmax()]):
        shingle_mask = np.zeros(len(vocabulary), bool)
        shingle_mask[codes[offsets[index] : offsets[index] + sizes[index]]] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask[codes], offsets, dtype=np.int64
        )
        is_similar = 100 * intersection_sizes >= min_percent * (
            sizes + sizes[index] - intersection_sizes
        )
        for other_group in set(groups[is_similar].tolist()):
            forest.union(int(groups[index]), other_group)
            groups[groups == other_group] = groups[index]
        if (groups == groups[0]).all():
            break
    return forest

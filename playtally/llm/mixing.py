"""Sample a corpus to target weights over a hierarchy, such as domain, language and source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    log2,
    sequence,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.llm.tables import pack_rows, unpack_rows
from playtally.llm.text import word_count
from playtally.operators.lookup import join_lookup, store
from playtally.sources.workspace import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree. Siblings split their parent's budget by their values' weights.

    A value that is null or not in ``weights`` gets weight ``default``. Weight 0 excludes a branch.
    """

    value: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            isfinite(w) and w >= 0 for w in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, value: Column) -> Column:
        cases = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*cases, lit(float(self.default)))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: float = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample rows totalling ``budget`` tokens, which defaults to the token count of ``docs``.

    A leaf's capacity is ``max_epochs`` times its token count. Budget beyond a branch's capacity is
    redistributed to its siblings, and only once they are exhausted to its parent's siblings. If
    the budget exceeds the capacity of the whole tree, the sample is capped at that capacity.

    Each epoch orders a leaf's documents by a seeded hash, and the leaf's sample is a prefix of its
    concatenated epochs. A row is returned once for each zero-based ``epoch`` that samples it, with
    its ``epoch_order`` and ``tokens_taken``. The latter is its full token count, except for the
    last row of a leaf, whose text is left intact for the consumer to truncate.

    ``tokens`` is a row's token count and defaults to its word count; rows without tokens are never
    sampled. Rows with equal ``doc_id`` and ``text`` tie. Ties at a leaf's cutoff split the
    remaining tokens equally, rounded down. Other columns pass through, unless they share a name
    with one of the three output columns.

    No text is shuffled, but ``docs`` is read twice, so materialize a costly ``token_count`` first.
    """
    if not levels or not max_epochs > 0 or (budget or 0) < 0:
        raise ValueError(
            "mixing needs a level, a positive max_epochs and no negative budget"
        )
    path = array(*[level.value.cast("string") for level in levels])
    packed = pack_rows(
        docs,
        path.alias("path"),
        xxhash64(to_json(path)).alias("leaf"),
        xxhash64("doc_id", "text").alias("identity"),
        (word_count(col("text")) if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
    )
    token_counts = materialize(packed.drop("row")).filter("tokens > 0")
    leaves = token_counts.groupBy("leaf", "path").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("rows")
    )
    quotas = store(
        allocate_leaf_budgets(materialize(leaves), levels, budget, max_epochs).select(
            "leaf",
            "rows",
            expr("budget div tokens").alias("whole_epochs"),
            (col("budget") % col("tokens")).alias("wanted"),
        )
    )

    def epoch_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(seed), epoch_col, "identity")

    with_quotas = join_lookup(token_counts, quotas, ["leaf"], spread=["identity"])
    cutoffs = _find_sampling_cutoffs(
        with_quotas.filter("wanted > 0").withColumn(
            "order", epoch_sort_key("whole_epochs")
        )
    )
    sampling_plan = quotas.rows.select("leaf", "whole_epochs").join(
        cutoffs, "leaf", "left"
    )

    in_partial_epoch = when(
        epoch_sort_key("whole_epochs") <= col("last_order"), 1
    ).otherwise(0)
    num_epochs = col("whole_epochs") + in_partial_epoch
    is_cutoff = (col("epoch") == col("whole_epochs")) & (
        epoch_sort_key("epoch") == col("last_order")
    )
    sampled = (
        join_lookup(packed.drop("path"), sampling_plan, ["leaf"], spread=["identity"])
        .withColumn(
            "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
        )
        .withColumn(
            "taken", least(zeroifnull("tokens"), when(is_cutoff, col("last_tokens")))
        )
        .filter("taken > 0")
    )
    return unpack_rows(
        sampled,
        epoch=col("epoch"),
        epoch_order=epoch_sort_key("epoch"),
        tokens_taken=col("taken"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add a ``budget`` column to ``leaves`` (``path``, ``tokens``), dropping zero-weight branches.

    Capacities are summed bottom-up, and budgets are then allocated top-down, capped at capacity.
    A shortfall is therefore redistributed outside a branch only when the whole branch is exhausted.
    """
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight_of(col("path")[depth]) > 0)
    total_budget = (
        F.sum("tokens") if budget is None else F.max(lit(budget).cast("long"))
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    capacity = F.sum(floor(col("tokens") * max_epochs)).alias("capacity")
    for depth, level in enumerate(levels):
        children = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(capacity)
            .withColumn("weight", level.weight_of(col("path")[depth]))
            .withColumn("parent", F.slice("path", 1, depth))
        )
        nodes = _allocate_child_budgets(
            children.join(nodes.toDF("parent", "shared"), "parent")
        )
    return leaves.join(nodes, "path")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s budget (``shared``) by ``weight``, up to each child's ``capacity``.

    Children reach their cap in order of capacity per unit weight, so running sums in that order
    find all capped children in one pass. Rounding the cumulative allocation of the uncapped
    children makes their integer budgets sum to the remaining budget.
    """
    capacity, weight, parent_budget, is_capped = map(
        col, ("capacity", "weight", "shared", "short")
    )
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = parent_budget - (F.sum(capacity).over(running_window) - capacity)
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    uncapped_budget = parent_budget - F.sum(
        when(is_capped, capacity).otherwise(0)
    ).over(full_window)
    uncapped_weight = F.sum(when(is_capped, 0.0).otherwise(weight))
    cumulative_allocation = F.round(
        uncapped_budget
        * try_divide(
            uncapped_weight.over(running_window), uncapped_weight.over(full_window)
        )
    ).cast("long")
    allocation = least(
        capacity, col("given") - lag("given", default=0).over(sibling_window)
    )
    return (
        children.withColumn(
            "short", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn("given", cumulative_allocation)
        .select("path", when(is_capped, capacity).otherwise(allocation).alias("budget"))
    )


def _find_sampling_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find each leaf's cutoff sort key (``last_order``) and tokens to take there (``last_tokens``).

    The cutoff is where the running token count reaches ``wanted``. To avoid a full sort, a leaf of
    n rows is bucketed into about sqrt(n) ranges by the leading bits of the sort key. Per-range
    totals locate the range containing the cutoff, and only that range is sorted.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("leaf", "wanted", order_col).agg(
            F.sum("tokens").alias("tokens"), count("*").alias("ties")
        )
        running_total = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy(order_col)
        )
        remaining_tokens = col("wanted") - running_total + col("tokens")
        return totals.withColumn("wanted", remaining_tokens).filter(
            "wanted BETWEEN 1 AND tokens"
        )

    shift_bits = (63 - floor(log2("rows") / 2)).cast("int")
    bucketed = candidates.withColumn(
        "range", call_function("shiftright", col("order"), shift_bits)
    )
    cutoff_ranges = find_cutoff(bucketed, "range").select("leaf", "range", "wanted")
    rows_in_range = join_lookup(
        bucketed.drop("wanted"), cutoff_ranges, ["leaf", "range"]
    )
    return find_cutoff(rows_in_range, "order").select(
        "leaf",
        col("order").alias("last_order"),
        expr("wanted div ties").alias("last_tokens"),
    )

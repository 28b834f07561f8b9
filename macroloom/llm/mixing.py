"""Mix sources to target weights by hierarchical budgeting, with built-in Spark functions only.

The levels, such as domain, language and source, form a tree. Capacities are summed bottom-up, and
the budget is allocated top-down by weight. Any share that exceeds a child's capacity is
redistributed to its siblings, and to the parent's siblings only once all children are exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from macroloom.operators.joins import (
    lookup_join,
    unique_column_names,
    stored_lookup_join,
)
from macroloom.storage import materialize

# Token sums narrow each leaf's cutoff to one of 256 buckets, twice. Only the final one is sorted.
_SLICE_SHIFTS = (56, 48)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that labels its nodes, and their weights among siblings.

    A weight is looked up by the node's path, such as `web/de`, then by its label alone.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, path: Column) -> Column:
        entries = (
            (lit(name), lit(float(value))) for name, value in self.weights.items()
        )
        weights = create_map(*chain.from_iterable(entries)).cast("map<string,double>")
        lookup_keys = array_join(path, "/", ""), element_at(path, -1)
        return coalesce(
            *(try_element_at(weights, key) for key in lookup_keys), lit(self.default)
        )


def word_count() -> Column:
    """Count the words in `text` to approximate its token count without a tokenizer."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | float = 1.0,
    max_epochs: float = 2.0,
    tokens: Column | None = None,
    seed: int = 0,
    epoch_column: str = "epoch",
) -> DataFrame:
    """Return the mixture, with one row per document and zero-based epoch in which it is sampled.

    `budget` is a token count or, as a float, a multiple of the corpus size. `tokens` is each
    document's token count and defaults to its word count. Each leaf contributes full epochs first.
    Its last epoch takes the shortest prefix of a seeded shuffle that meets the budget, so a leaf
    exceeds its budget by less than one document and that document's duplicates.

    A null label is a node with the level's default weight. Documents without tokens are never
    sampled, and duplicate rows are sampled together. Texts are not shuffled between partitions as
    long as the leaf table is small enough to broadcast.
    """
    path_col, doc_hash_col, plan_col = unique_column_names(
        docs.columns, "path", "identity", "plan"
    )
    n_tokens = coalesce(word_count() if tokens is None else tokens, lit(0)).cast("long")
    has_tokens = (
        col("text").rlike(r"[^\x20\x09-\x0D]") if tokens is None else n_tokens > 0
    )
    labels = [col(x.label) if isinstance(x.label, str) else x.label for x in levels]
    eligible_docs = docs.filter(has_tokens).withColumns(
        {
            path_col: array(*(label.cast("string") for label in labels)),
            doc_hash_col: xxhash64("doc_id", "text"),
        }
    )
    token_counts = eligible_docs.select(path_col, doc_hash_col, n_tokens).toDF(
        "path", "identity", "n_tokens"
    )
    token_counts = materialize(token_counts, "token-counts")
    leaves = token_counts.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    budgets = allocate_budget(materialize(leaves, "leaves"), levels, budget, max_epochs)
    cutoffs = _compute_cutoffs(token_counts, budgets, seed).select(
        col("path").alias(path_col), struct("whole_epochs", "last_draw").alias(plan_col)
    )

    whole_epochs = col(plan_col)["whole_epochs"]
    cutoff_key = col(plan_col)["last_draw"]
    in_prefix = _shuffle_key(seed, whole_epochs, col(doc_hash_col)) <= cutoff_key
    n_epochs = whole_epochs + when(in_prefix, 1).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    docs_with_cutoffs = lookup_join(eligible_docs, cutoffs, [path_col])
    return docs_with_cutoffs.withColumn(epoch_column, explode(epochs)).drop(
        path_col, doc_hash_col, plan_col
    )


def allocate_budget(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | float,
    max_epochs: float,
) -> DataFrame:
    """Allocate a `budget` to each leaf, given its `path` of labels and its token count `supply`.

    Budgets are integers. They sum to the requested total, capped at the tree's capacity over
    `max_epochs`. A node with weight 0 gets nothing, even if the total cannot otherwise be met.
    """
    if budget < 0 or max_epochs <= 0 or not levels:
        raise ValueError(
            "need a level, a budget of 0 or more and a positive max_epochs"
        )
    nodes = leaves.withColumn("capacity", floor(col("supply") * max_epochs))
    level_dfs = []
    for depth, level in reversed(list(enumerate(levels))):
        weight = level.weight(col("path"))
        level_df = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": weight,
                "capacity": when(weight > 0, col("capacity")).otherwise(0),
            }
        )
        level_dfs.append(level_df)
        nodes = level_df.groupBy(col("parent").alias("path")).agg(
            F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")
        )
    target_tokens = (
        floor(col("supply") * budget) if isinstance(budget, float) else lit(budget)
    )
    allocations = nodes.withColumn("budget", least(target_tokens, col("capacity")))
    for level_df in reversed(level_dfs):
        parents = allocations.select(
            col("path").alias("parent"), col("budget").alias("available")
        )
        allocations = _allocate_among_siblings(level_df.join(parents, "parent"))
    return allocations.select("path", "supply", "budget")


def _allocate_among_siblings(children: DataFrame) -> DataFrame:
    """Allocate by water-filling, exhausting children in order of capacity-to-weight ratio."""
    capacity = col("capacity")
    weight = col("weight")
    available = col("available")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(try_divide(capacity, weight), "path")

    remaining_budget = available - (F.sum(capacity).over(ordered_window) - capacity)
    remaining_weight = F.sum(weight).over(sibling_window) - (
        F.sum(weight).over(ordered_window) - weight
    )
    flagged = children.withColumn(
        "exhausted", capacity * remaining_weight <= remaining_budget * weight
    )

    is_exhausted = col("exhausted")
    active_budget = available - F.sum(when(is_exhausted, capacity).otherwise(0)).over(
        sibling_window
    )
    active_weight = F.sum(when(is_exhausted, 0.0).otherwise(weight))
    # Rounding the running total, not each share, keeps the sum exact.
    running_total = F.round(
        active_budget
        * try_divide(
            active_weight.over(ordered_window), active_weight.over(sibling_window)
        )
    )
    with_running_total = flagged.withColumn("so_far", running_total.cast("long"))
    share = col("so_far") - lag("so_far", 1, 0).over(ordered_window)
    return with_running_total.withColumn(
        "budget", when(is_exhausted, capacity).otherwise(least(share, capacity))
    )


def _shuffle_key(seed: int, epoch: Column, doc_hash: Column) -> Column:
    """Return a document's seeded pseudorandom sort key for an epoch."""
    return xxhash64(lit(seed), epoch, doc_hash)


def _compute_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's `whole_epochs` and the cutoff key `last_draw` of any partial epoch."""
    epochs = budgets.selectExpr(
        "path", "int(budget div supply) AS whole_epochs", "budget % supply AS needed"
    )
    epochs = materialize(epochs, "budgets")
    candidates = stored_lookup_join(token_counts, epochs.filter("needed > 0"), ["path"])
    candidates = candidates.withColumn(
        "draw", _shuffle_key(seed, col("whole_epochs"), col("identity"))
    )
    for shift in _SLICE_SHIFTS:
        bucketed = candidates.withColumn("slice", shiftright("draw", shift))
        candidates = lookup_join(
            bucketed.drop("needed"),
            _find_cutoff_step(bucketed, "slice"),
            ["path", "slice"],
        )
    cutoffs = _find_cutoff_step(candidates, "draw").select(
        "path", col("draw").alias("last_draw")
    )
    return epochs.join(cutoffs, "path", "left")


def _find_cutoff_step(candidates: DataFrame, step_col: str) -> DataFrame:
    """Return the step where each leaf's cumulative tokens reach `needed`, with the remainder."""
    step_totals = candidates.groupBy("path", "needed", step_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - col("n_tokens")
    remaining = step_totals.withColumn("needed", col("needed") - preceding_tokens)
    return remaining.filter("needed BETWEEN 1 AND n_tokens").select(
        "path", step_col, "needed"
    )

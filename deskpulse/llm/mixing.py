"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each document has a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as fit in its
target, and the remainder is filled with documents whose hash is below a threshold. The threshold comes from a histogram
of word counts by hash prefix: only the bucket that crosses the target is refined, until it contains one document.
Hashes do not depend on the budget, so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.corpus import ASCII_WHITESPACE, null_to_empty, written
from deskpulse.operators.joins import lookup_join

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10
MAX_REPEATS = 3


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, word count (``size``) and hash (``draw``). Null text has size 0."""
    word_count = F.regexp_count(
        null_to_empty("text"), F.lit(f"[^{ASCII_WHITESPACE}]++")
    ).cast("bigint")
    return written(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.lit([float(weight) for weight in cycle])
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", F.get(weights, source_index % len(cycle)))
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and hash ``threshold`` per ``budget`` and ``source``.

    ``sizes`` is the output of `measure_documents`. Each budget is a multiple of the total word count and is allocated
    in proportion to ``weights``. Targets are capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources. Null is treated as a regular source, and sources without a positive weight get
    a target of 0. The sampled word count is within half a document of the target.
    """
    targets = written(_allocate_budgets(sizes, weights, budgets, max_repeats))
    return written(
        targets.join(
            _compute_sampling_thresholds(sizes, targets), ["budget", "group"], "left"
        ).select(
            "budget",
            "group.source",
            "source_size",
            "target",
            "epochs",
            F.nvl("threshold", F.lit(0)).alias("threshold"),
        )
    )


def count_copies(sizes: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add ``source_size``, ``target``, and each document's ``copies`` and sampled words (``taken``) to ``sizes``.

    Documents without words are never sampled. Duplicate rows share a hash, so they are sampled together.
    """
    with_copies = _with_copy_counts(sizes, plan, budget, has_words=F.col("size") > 0)
    return with_copies.withColumn("taken", F.col("copies") * F.col("size"))


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Replicate each row by its `count_copies` count. ``seed`` must match the one passed to `measure_documents`."""
    has_words = null_to_empty("text").rlike(f"[^{ASCII_WHITESPACE}]").alias("has_words")
    hashed_docs = docs.select(
        "source",
        _sampling_hash(seed).alias("draw"),
        has_words,
        F.struct("*").alias("row"),
    )
    with_copies = _with_copy_counts(hashed_docs, plan, budget, F.col("has_words"))
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", null_to_empty("text")),
        64 - SAMPLING_HASH_BITS,
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("group")


def _allocate_budgets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate each budget across sources by water-filling. Window partitions contain only one row per source.

    Sources reach their cap in ascending order of cap / weight. Assuming that exactly the first k are capped
    underestimates the words per unit weight unless k is correct, so the maximum over all k is the true value.
    """
    totals = sizes.groupBy(_source_join_key()).agg(F.sum("size").alias("source_size"))
    weighted = totals.join(
        weights.groupBy(_source_join_key()).agg(F.sum("weight").alias("weight")),
        "group",
        "left",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    budget_window = Window.partitionBy("budget")
    cumulative_window = budget_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "group"
    )
    allocated_words = F.sum(cap).over(cumulative_window) - cap
    remaining_weight = F.sum(weight).over(
        budget_window.orderBy(
            F.try_divide(cap, weight).desc_nulls_first(), F.desc("group")
        )
    )
    target_words = F.round("target").cast("bigint")
    return (
        weighted.withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "level",
            F.try_divide(
                F.col("budget") * F.sum("source_size").over(budget_window)
                - allocated_words,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                cap, weight * F.nvl(F.max("level").over(budget_window), F.lit(0.0))
            ),
        )
        .withColumn("rest", F.nvl(F.try_mod(target_words, "source_size"), F.lit(0)))
        .withColumn(
            "epochs",
            F.nvl(
                F.try_divide(target_words - F.col("rest"), "source_size"), F.lit(0)
            ).cast("int"),
        )
        .select("budget", "group", "source_size", "target", "epochs", "rest")
    )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target, find the hash threshold whose sampled word count is closest to the remainder (``rest``)."""
    docs = sizes.filter("size > 0").select(_source_join_key(), "size", "draw")
    pending = targets.filter("rest > 0").select(
        "budget", "group", F.lit(0).cast("bigint").alias("prefix"), "rest"
    )
    thresholds = []
    for suffix_bits in range(SAMPLING_HASH_BITS, 0, -BUCKET_BITS):
        candidates = docs.withColumn("prefix", F.shiftright("draw", suffix_bits))
        if thresholds:
            candidates = candidates.join(pending, ["group", "prefix"], "left_semi")
        boundary_buckets = written(
            _build_histogram(candidates, suffix_bits - BUCKET_BITS)
            .join(pending, ["group", "prefix"])
            .withColumn("rest", F.col("rest") - F.col("words_below"))
            .filter("rest >= 0 AND rest < words")
        )
        round_up = (2 * F.col("rest") >= F.col("words")).cast("bigint")
        resolved = boundary_buckets.filter("lowest = highest")
        thresholds.append(
            resolved.select(
                "budget", "group", (F.col("lowest") + round_up).alias("threshold")
            )
        )
        pending = boundary_buckets.filter("lowest < highest").selectExpr(
            "budget", "`group`", "bucket AS prefix", "rest"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, thresholds)


def _build_histogram(docs: DataFrame, suffix_bits: int) -> DataFrame:
    buckets = docs.groupBy(
        "group", "prefix", F.shiftright("draw", suffix_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("group", "prefix").orderBy("bucket")
    )
    return buckets.withColumn("words_below", cumulative_words - F.col("words"))


def _with_copy_counts(
    hashed_docs: DataFrame, plan: DataFrame, budget: float, has_words: Column
) -> DataFrame:
    budget_plan = plan.filter(F.col("budget") == budget).select(
        _source_join_key(), "source_size", "target", "epochs", "threshold"
    )
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
    joined = lookup_join(
        hashed_docs.select("*", _source_join_key()),
        budget_plan,
        ["group"],
        spread_by="draw",
    )
    return joined.withColumn("copies", F.nvl(F.when(has_words, copies), F.lit(0))).drop(
        "group", "epochs", "threshold"
    )

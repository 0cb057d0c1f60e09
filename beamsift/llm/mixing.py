"""Data mixing with source weights that change over the course of training.

A source's schedule is a list of weights at evenly spaced times from the start of training to the
end, linearly interpolated. Its integral, scaled to the source's target, is the cumulative token
demand for that source. Each source's documents are read in a shuffled order that repeats every
epoch. Inverting the cumulative demand at a document's offset in that order gives its scheduled
time, and the total demand across all sources at that time gives its position.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from beamsift.llm.corpus import deduplicate_by_id, word_count
from beamsift.llm.stages import skew_safe_lookup
from beamsift.operators.ordering import with_running_totals
from beamsift.sources.workspace import materialize_as_parquet

# Approximate documents per bucket. Bucketing keeps a single task from holding an entire source.
BUCKET_DOCUMENTS = 2**12
_BUCKETS_PER_RANGE = 2**12


@dataclass(frozen=True)
class MixPlan:
    """The order in which documents are read during training.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``reads`` has one row per document read: ``doc_id``, ``size``, ``epoch`` (zero-based) and
    ``position``, the number of tokens scheduled before the midpoint of that read.
    """

    documents: DataFrame
    reads: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with total tokens read (``taken``), sorted by ``first_position``."""
        read_stats = self.reads.groupBy("doc_id").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        usage = self.documents.join(read_stats, "doc_id", "left").fillna({"taken": 0})
        return usage.orderBy(asc_nulls_last("first_position"), "doc_id")

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return a ``docs`` row per read, globally sorted, with ``epoch`` and ``position`` set."""
        deduplicated = deduplicate_by_id(
            docs.drop("epoch", "position"), greatest=("text", "source")
        )
        return deduplicated.join(self.reads.drop("size"), "doc_id").orderBy(
            "position", "doc_id", "epoch"
        )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a word budget equal to the corpus size and round-robin mean weights 1, 2, 3.

    Training starts with a uniform mix and shifts linearly towards the higher-weighted sources.
    """
    sizes = compute_document_sizes(docs)
    weights = round_robin_weights(sizes, (1, 2, 3))
    return plan_mix(
        sizes, weights.withColumn("schedule", linear_schedule(col("weight"), start=1))
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Rows with a null id are dropped. For duplicate ids, the row with the greatest text is kept.
    """
    deduplicated = deduplicate_by_id(
        docs.select("doc_id", "text", "source"), greatest=("text", "source")
    )
    return materialize_as_parquet(
        deduplicated.select("doc_id", "source", word_count("text").alias("size"))
    )


def round_robin_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign weights to sources round-robin, in code-point order with nulls last."""
    sources = sizes.select("source", lit(1).alias("one")).distinct()
    ranked = with_running_totals(
        sources, [], [asc_nulls_last("source")], {"rank": "one"}
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def linear_schedule(weight: Column, start: float) -> Column:
    """Return a linear schedule that begins at ``start`` and has a mean of ``weight``."""
    return array(lit(float(start)), 2.0 * weight - start)


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Order documents for a training run of ``budget`` times the size of the corpus.

    ``sizes`` has the schema returned by ``compute_document_sizes``, in any unit. ``schedules`` has
    one row per ``source`` with a ``schedule`` of two or more weights. All schedules must have the
    same length. The budget is allocated in proportion to mean weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by
    weight. Documents are never split: each source ends with the document that brings it closest
    to its target, so it deviates by at most half a document.

    A null source is treated as a regular source. Null and negative weights count as 0. Empty
    documents, and sources without a schedule or a positive weight, are never read. The shuffle
    order depends only on the ids and ``seed``, and position ties are broken by id. Empty input
    returns no rows.
    """
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    sizes = sizes.select(
        "doc_id", "source", greatest("size", lit(0)).alias("size"), join_key
    )
    weights = transform("schedule", lambda weight: greatest(weight, lit(0.0)))
    source_schedules = schedules.groupBy(join_key).agg(F.max(weights).alias("schedule"))
    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources = totals.join(source_schedules, "key", "left")
    sources = materialize_as_parquet(
        sources.withColumn(
            "weight", coalesce(_integrate_segments(col("schedule")), lit(0.0))
        )
    )

    target = _target_size(sources, budget, max_epochs)
    rate = transform("schedule", lambda weight: weight * try_divide(target, "weight"))
    sources = sources.select(
        "key", "source_size", "n", target.alias("target"), rate.alias("rate")
    )
    documents = skew_safe_lookup(sizes, sources, "key")

    reads = _plan_reads(
        materialize_as_parquet(
            _with_offsets(documents.filter("size > 0 AND target > 0"), seed)
        )
    )
    reads = reads.withColumn(
        "moment", _time_at_demand(col("rate"), col("start") + col("size") / 2)
    )
    position = _cumulative_demand(lit(_overall_rate(sources)), col("moment"))
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        materialize_as_parquet(
            reads.select(
                "doc_id", "size", "epoch", F.round(position, 3).alias("position")
            )
        ),
    )


def _target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate targets by water-filling: each source gets ``min(cap, level * weight)``.

    With sources sorted by saturation point, capping the correct prefix gives the true level and
    any other prefix underestimates it, so the level is the maximum over all prefixes.
    """
    cap = col("source_size") * float(max_epochs)
    token_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter("weight > 0").withColumn("cap", cap)
    totals = with_running_totals(
        weighted.withColumn("fills_at", cap / col("weight")),
        [],
        ["fills_at", "key"],
        {"caps": "cap", "weights": "weight"},
        {"all_weights": "weight"},
    )
    uncapped_weight = col("all_weights") - col("weights") + col("weight")
    level = (
        totals.agg(F.max((token_budget - col("caps") + cap) / uncapped_weight)).first()[
            0
        ]
        or 0.0
    )
    return least(cap, level * col("weight"))


def _overall_rate(sources: DataFrame) -> list[float]:
    """Sum the rates of all sources at each schedule knot."""
    knots = sources.filter("target > 0").select(
        posexplode("rate").alias("knot", "rate")
    )
    # Sum as decimals so the result does not depend on aggregation order.
    total = F.sum(col("rate").cast("decimal(28, 8)")).cast("double")
    rows = (
        knots.groupBy("knot")
        .agg(total.alias("rate"), count("*").alias("sources"))
        .collect()
    )
    if len(rows) == 1 or len({row.sources for row in rows}) > 1:
        raise ValueError(
            "all schedules must have the same number of weights, and at least two"
        )
    return [row.rate for row in sorted(rows)] or [0.0, 0.0]


def _with_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's token ``offset`` within its source's shuffled order.

    Documents are ordered by a uniform hash, so equal-width buckets are balanced. Prefix sums run
    at three levels: documents in a bucket, buckets in a range and ranges in a source.
    """
    sort_key = pmod(xxhash64("doc_id", lit(seed)), lit(2**53)) / 2**53
    bucket = floor(sort_key * ceil(col("n") / BUCKET_DOCUMENTS))
    rows = documents.withColumns({"draw": sort_key, "bucket": bucket})
    rows = rows.withColumn("range", floor(col("bucket") / _BUCKETS_PER_RANGE))

    def sum_preceding(partition_cols: list[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    buckets = rows.groupBy("key", "range", "bucket").agg(F.sum("size").alias("size"))
    ranges = buckets.groupBy("key", "range").agg(F.sum("size").alias("size"))
    ranges = ranges.select(
        "key", "range", sum_preceding(["key"], "range").alias("base")
    )
    base = col("base") + sum_preceding(["key", "range"], "bucket")
    buckets = buckets.join(ranges, ["key", "range"]).select(
        "key", "bucket", base.alias("base")
    )
    offset = col("base") + sum_preceding(["key", "bucket"], "draw", "doc_id")
    return rows.join(buckets, ["key", "bucket"]).withColumn("offset", offset)


def _plan_reads(documents: DataFrame) -> DataFrame:
    """Return the reads for each source, with their ``start`` token offsets within that source.

    Includes all reads that fit the target, plus a final one if it brings the total closer.
    """
    size = col("size")
    target = col("target")
    gap = col("gap")
    epochs = sequence(lit(0), ceil(target / col("source_size")).cast("int") - 1)
    reads = documents.withColumn("epoch", explode(epochs))
    reads = reads.withColumn("start", col("epoch") * col("source_size") + col("offset"))
    within_target = col("start") + size <= target

    overflow = reads.filter(~within_target)
    gaps = overflow.groupBy("key").agg(F.max(target - col("start")).alias("gap"))
    candidates = (
        skew_safe_lookup(overflow, gaps, "key")
        .filter(size < 2 * gap)
        .withColumn("start", target - gap)
    )
    columns = ("doc_id", "size", "epoch", "start", "rate")
    best_fit = F.min(struct(F.abs(size - gap).alias("miss"), *columns)).alias("read")
    final_reads = candidates.groupBy("key").agg(best_fit).select("read.*").drop("miss")
    return reads.filter(within_target).select(*columns).unionByName(final_reads)


def _integrate_segments(rate: Column, n_segments: Column | None = None) -> Column:
    """Integrate a schedule over its first ``n_segments`` unit-length segments (default: all)."""
    last = greatest(F.size(rate) - 1, lit(0)) if n_segments is None else n_segments
    total = aggregate(
        F.slice(rate, 1, last + 1), lit(0.0), lambda acc, knot: acc + knot
    )
    return total - (get(rate, 0) + get(rate, last)) / 2


def _cumulative_demand(rate: Column, time: Column) -> Column:
    """Integrate a schedule from 0 to ``time``."""
    segment = least(floor(time).cast("int"), F.size(rate) - 2)
    dt = time - segment
    start_rate = rate[segment]
    end_rate = rate[segment + 1]
    return _integrate_segments(rate, segment) + dt * (
        start_rate + dt * (end_rate - start_rate) / 2
    )


def _time_at_demand(rate: Column, demand: Column) -> Column:
    """Invert ``_cumulative_demand`` by finding the segment and solving its quadratic."""
    segments = sequence(lit(0), F.size(rate) - 2)
    segment = array_max(
        F.filter(segments, lambda i: _integrate_segments(rate, i) < demand)
    )
    residual = demand - _integrate_segments(rate, segment)
    start_rate = rate[segment]
    end_rate = rate[segment + 1]
    root = sqrt(
        greatest(
            start_rate * start_rate + 2 * (end_rate - start_rate) * residual, lit(0.0)
        )
    )
    return segment + least(try_divide(2 * residual, start_rate + root), lit(1.0))

"""Mixing sources to target weights over the course of a training run.

Every source gets a target number of words from its weight. Its documents are put
in a fixed random order and read from the start, again from the start if the target
exceeds them. Meanwhile its weight moves over the run from one factor to another.
The integral of that schedule says how many of the source's words are due by each
moment; inverting it turns a document's place in the source into its moment in the
run. Sorting all documents by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = 4096  # pieces of a source whose sizes are summed apart, so no source is one group


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code point order, NULL last. Together the
    targets are ``share`` times all sizes. None exceeds ``most`` times its source; what
    is over goes to the others by weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("number", F.row_number().over(by_name) - 1)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = numbered.withColumn("weight", F.get(cycle, F.col("number") % len(weights)))
    # Sources reach their bound in the order of bound / weight. Once those before a source are at
    # their bounds, the rest of the words spread over the rest of the weights at some rate. That
    # rate grows up to the first source it leaves within its bound, which is the rate to use.
    bound = most * F.col("source_size")
    rise = Window.orderBy(bound / F.col("weight"), "number")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(bound).over(rise.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rise.rowsBetween(0, Window.unboundedFollowing))
    rated = weighed.withColumn("rate", (share * F.sum("source_size").over(everything) - full) / left)
    level = F.max("rate").over(everything)
    target = F.least(bound, level * F.col("weight"))
    return rated.withColumn("target", target.cast("double")).select("source", "source_size", "number", "target")


def moment(place: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source has given the share ``place`` of its words.

    Its weight moves evenly from ``start`` to ``end``, so the words due by time t are
    (start t + (end - start) t² / 2) over the same at t = 1; this is the inverse.
    """
    root = F.sqrt(start * start + (end * end - start * start) * place)
    return F.when(start == end, place).otherwise((root - start) / (end - start))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float = 1.5,
    most: float = 2.0,
    ramps: Sequence[tuple[float, float]] = ((1.5, 0.5), (0.5, 1.5), (1.0, 1.0)),
    seed: int = 17,
) -> DataFrame:
    """Training order of ``docs`` (``doc_id``, ``source`` and any others).

    ``size`` gives a document's words (NULL: 0). Returns one row per row of ``docs``:
    document (all its columns), size, source_size, target, taken (words read from it,
    repeats counted) and moments (when it is read, once per reading). The reading that
    reaches the target stops there, so ``taken`` may end inside a document. The order
    within a source depends on ``doc_id`` and ``seed`` alone; equal rows are
    interchangeable.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
        F.shiftrightunsigned(order, 64 - SPANS.bit_length() + 1).cast("int").alias("span"),
        F.col("doc_id").alias("tie"),
    )
    spans = rows.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    totals = spans.groupBy("source").agg(F.sum("span_size").alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    earlier = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    begins = spans.withColumn("begin", F.coalesce(F.sum("span_size").over(earlier), F.lit(0)))
    plan = begins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
    plan = plan.select(F.col("b.source").alias("plan_source"), F.col("span").alias("plan_span"), "begin", "source_size", "number", "target")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("span") == F.col("plan_span")))
    before = Window.partitionBy("source", "span").orderBy("order", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = joined.withColumn("begin", F.col("begin") + F.coalesce(F.sum("size").over(before), F.lit(0)))

    due = F.floor("target")
    times = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    starts = F.transform(times, lambda k: F.col("begin") + k * F.col("source_size"))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda sum_, s: sum_ + F.greatest(F.lit(0), F.least(F.col("size"), due - s)))
    ramp = F.get(F.array(*(F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in ramps)), F.col("number") % len(ramps))
    moments = F.transform(
        F.filter(starts, lambda s: (s < due) & (F.col("size") > 0)),
        lambda s: moment(s / F.col("target"), ramp["a"], ramp["b"]),
    )
    return placed.select("document", "size", "source_size", "target", taken.alias("taken"), moments.alias("moments"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of ``mixed`` whole, one row per reading, sorted by moment across all partitions.

    Readings at the same moment are sorted by a digest of the document, then by ``doc_id``.
    """
    readings = mixed.select("document", F.explode("moments").alias("moment"))
    return readings.orderBy("moment", F.xxhash64("document"), "document.doc_id").select("document.*")

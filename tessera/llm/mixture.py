"""Mixing of sources to target weights by entropy balancing.

For each source the rates w of its documents solve

    minimise  sum v (w log w - w + 1)   subject to   sum size * w = target,  0 <= w <= 2

so each rate is an exponential tilt of 1: w = min(2, exp(lambda * size / v)).  With v = size + the
source's mean size the tilt levels off with length: a source is not thinned by driving out its long
documents.  One multiplier a source is left to find; the dual is convex and each Newton step is one
aggregate over the stored histogram of sizes, which is sufficient for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ranks import rank_in_groups, shuffled_order
from tessera.llm.store import store
from tessera.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_COPIES = 2
SHARE = 1.5
STEPS = 60
PHASES = 64
TOLERANCE = 1e-7


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Per source (by code point, null last) its size, mean size and target.

    ``share`` of all sizes is split by the repeating ``weights``; a target stops at ``most`` times its
    source's size and what is above is split again among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    by_need = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                        F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("_docs"))
            .withColumn("_weight", weight).withColumn("_cap", most * F.col("source_size")))
    # In order of cap over weight the first sources reach their caps; the level is what the others get a weight.
    capped = F.coalesce(F.sum("_cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    rows = rows.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    return (rows.withColumn("_level", F.min_by("_level", F.when(fits.isNotNull(), F.col("_cap") / F.col("_weight")))
                            .over(everything))
            .select("source", "source_size", (F.col("source_size") / F.col("_docs")).alias("mean_size"),
                    F.least(F.col("_cap").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
                    .alias("target")))


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of rows, so that reruns agree to the last bit."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def document_rates(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """The histogram with the rate of each (source, size), by Newton steps kept inside a shrinking bracket."""
    tilt = F.when(F.col("size") > 0, F.col("size") / (F.col("size") + F.col("mean_size"))).otherwise(0.0)
    points = store(
        sizes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        .withColumn("tilt", tilt).withColumn("key", F.xxhash64(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))),
        "mixture-points")
    flattest = 1 + F.col("mean_size")
    start = F.log(F.col("target") / F.col("source_size"))
    state = (points.where("source_size > 0").groupBy("key").agg(*(F.first(c).alias(c) for c in ("target", "source_size", "mean_size")))
             .select("key", "target", (2 * start).alias("rate"), (F.least(start, F.lit(0.0)) * flattest - 1).alias("low"),
                     (F.log(F.lit(float(most))) * flattest + 1).alias("high"), F.lit(1.0).alias("off")))
    state = cut_lineage(state)
    weight = F.col("n") * F.col("size")
    tilted = F.exp(F.col("rate") * F.col("tilt"))
    for _ in range(STEPS):
        step = (points.select("key", "n", "size", "tilt").join(F.broadcast(state), "key").groupBy("key").agg(
            *(F.first(c).alias(c) for c in ("target", "rate", "low", "high")),
            _exact_sum(weight * F.least(tilted, F.lit(float(most)))).alias("taken"),
            _exact_sum(F.when(tilted < most, weight * F.col("tilt") * tilted).otherwise(0.0)).alias("slope")))
        gap = F.col("taken") - F.col("target")
        newton = F.col("rate") - gap / F.col("slope")
        step = (step.withColumn("low", F.when(gap < 0, F.col("rate")).otherwise(F.col("low")))
                .withColumn("high", F.when(gap > 0, F.col("rate")).otherwise(F.col("high")))
                .withColumn("off", F.abs(gap) / F.col("target")))
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        # One row a source, which every task of the next step gets anyway: one task adds up the partial sums.
        state = cut_lineage(step.select(
            "key", "target", F.when(F.col("off") <= TOLERANCE, F.col("rate")).when(inside, newton)
            .otherwise((F.col("low") + F.col("high")) / 2).alias("rate"), "low", "high", "off").coalesce(1))
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    rates = F.broadcast(state.select("key", "rate"))
    return (points.join(rates, "key", "left")
            .withColumn("rate", F.least(F.coalesce(tilted, F.lit(1.0)), F.lit(float(most)))).drop("key", "tilt"))


def copies_by_size(rates: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Whole copies for all documents of each (source, size): ``base`` each, one more for ``extra`` of them.

    Running sums of rates are rounded in the order of size, which bounds a source's error by its largest
    document.  Of ``PHASES`` places to round at, each source takes the one that comes closest to its target.
    """
    order = Window.partitionBy("source").orderBy("size")
    reached = F.sum(F.col("n") * F.col("rate")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    phased = (rates.withColumn("_reached", reached)
              .withColumn("_before", F.coalesce(F.lag("_reached").over(order), F.lit(0.0)))
              .withColumn("_phase", F.explode(F.sequence(F.lit(0), F.lit(PHASES - 1)))))
    shift = (F.col("_phase") + 0.5) / PHASES
    total = F.least(F.floor(F.col("_reached") + shift) - F.floor(F.col("_before") + shift), most * F.col("n"))
    phased = phased.withColumn("_total", total)
    closest = (phased.groupBy("source", "_phase")
               .agg(F.abs(F.sum(F.col("_total") * F.col("size")) - F.first("target")).alias("_off"))
               .groupBy("source").agg(F.min(F.struct("_off", "_phase"))["_phase"].alias("_best"))
               .withColumnRenamed("source", "_s"))
    return (phased.join(closest, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_phase") == F.col("_best")))
            .withColumn("base", F.expr("_total div n")).withColumn("extra", F.expr("_total % n"))
            .drop("_s", "_best", "_phase", "_reached", "_before", "_total", "rate"))


def mix_documents(docs: DataFrame, seed: int = 23) -> DataFrame:
    """How often the mix takes each document: stored rows with doc_id, text_crc32, source and size.

    Adds source_size, target, copies and taken (copies times size).  A null source is a source of its
    own, ordered last.  Which of several documents of one size get one copy more is drawn by a seeded hash.
    """
    sizes = store(docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mixture-sizes")
    plan = store(copies_by_size(document_rates(sizes, source_targets(sizes))), "mixture-copies")
    drawn = docs.withColumn("_order", shuffled_order(seed, F.col("doc_id"), F.col("text_crc32")))
    ranked = rank_in_groups(drawn, ["source", "size"], "_order", ["doc_id", "text_crc32"], "_rank", bits=6)
    plan = plan.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "source_size", "target", "base", "extra")
    copies = F.col("base") + (F.col("_rank") < F.col("extra")).cast("long")
    return (ranked.join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")))
            .withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_order", "_rank", "_s", "_z", "base", "extra"))

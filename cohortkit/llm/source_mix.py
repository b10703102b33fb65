"""Mixing sources to target weights by entropy balancing.

Each source should give a set share of all words. A document's rate, the number of times it is used, comes as close to
1 as the word targets allow (in relative entropy), and may not exceed ``MAX_RATE``. The solution is an exponential tilt,
``rate = min(MAX_RATE, exp(tilt * size))``, with one dual variable ``tilt`` for each source. The dual is convex; Newton
steps, each one aggregation over the counts of documents by source and size, solve it for all sources at once.

Rates are rounded into whole copies so that each source's words stay near its target: the fractions decide, through a
hash of the document's id, which documents get one copy more, up to the cut at which the source's words fit best.

All work is in built-in DataFrame functions. What is kept for each source is one row, and the ranking of sources is a
window over those rows alone. Null texts have size 0; null sources form a source of their own, which sorts last. Rows
with equal ids and texts get equal copies. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved

WEIGHTS = (5, 2, 1)
MAX_RATE = 3
MAX_STEPS = 60
TOLERANCE = 1e-6
BINS = 8192


def word_count(text: Column) -> Column:
    """Number of words that white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """A row for each source: ``source_size`` and ``target``, its words in the mix.

    Sources in code-point order take ``weights`` in turn. They share all words by weight, but none gets more than
    ``max_rate`` times its size; what is above goes to the others by weight. So every target is the smaller of
    that bound and ``level * weight``, where the level makes the targets add up to all words.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * float(max_rate)
    filling = Window.orderBy(F.col("full_at"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum(bound).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / rest
    ranked = sources.withColumn("weight", weight).withColumn("full_at", bound / F.col("weight")).withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return ranked.select("source", "source_size", F.least(bound, reached * F.col("weight")).alias("target"))


def _rate(max_rate: int) -> Column:
    """Copies that the tilt asks for; sizes are in units of the source's mean size."""
    return F.when(F.col("full"), F.lit(float(max_rate))).otherwise(
        F.least(F.lit(float(max_rate)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(50.0)))))


def solve(sizes: DataFrame, goals: DataFrame, max_rate: int = MAX_RATE) -> DataFrame:
    """``goals`` with ``tilt``, ``unit`` (mean size) and ``full`` (every document at ``max_rate``) of each source."""
    counts = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    unit = counts.groupBy(F.col("source").alias("s")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"))
    state = goals.join(unit, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumns({
        "full": F.col("target") >= F.col("source_size") * max_rate * (1 - 1e-9), "tilt": F.lit(0.0),
        "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"), "off": F.lit(1.0)})
    for step in range(MAX_STEPS):
        state = saved(state, "tilts")
        if step % 4 == 0 and not state.where(F.col("off") > TOLERANCE).head(1):
            break
        words, rate = F.col("size") * F.col("n"), _rate(max_rate)
        sums = counts.withColumnRenamed("source", "s").join(state, F.col("s").eqNullSafe(F.col("source"))).groupBy("s").agg(
            F.sum(words * rate).alias("words"),
            F.sum(F.when(rate < max_rate, words * rate * F.col("size") / F.col("unit")).otherwise(0.0)).alias("slope"))
        over = F.col("words") > F.col("target")
        newton = F.col("tilt") - F.try_divide(F.log(F.try_divide("words", "target")) * F.col("words"), F.col("slope"))
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        safe = (F.coalesce(newton > F.col("next_low"), F.col("next_low").isNull() & newton.isNotNull())
                & F.coalesce(newton < F.col("next_high"), F.col("next_high").isNull() & newton.isNotNull())
                & (F.abs(newton - F.col("tilt")) < 1 + F.abs(F.col("tilt"))))
        wide = F.when(over, 2 * F.col("tilt") - 1).otherwise(2 * F.col("tilt") + 1)
        state = (state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
                 .withColumns({"next_low": low, "next_high": high})
                 .withColumn("next", F.when(safe, newton).otherwise(F.coalesce((F.col("next_low") + F.col("next_high")) / 2, wide)))
                 .withColumn("off", F.when(F.col("full") | F.col("words").isNull(), 0.0)
                             .otherwise(F.coalesce(F.abs(F.try_divide("words", "target") - 1), F.lit(0.0))))
                 .withColumn("tilt", F.when(F.col("off") <= TOLERANCE, F.col("tilt")).otherwise(F.col("next")))
                 .select("source", "source_size", "target", "unit", "full", "tilt", F.col("next_low").alias("low"),
                         F.col("next_high").alias("high"), "off"))
    # Sums differ in their last digits from run to run; rounding keeps the copies the same.
    return state.select("source", "source_size", "target", "unit", "full", F.round("tilt", 8).alias("tilt"))


def _extra_bin(max_rate: int) -> Column:
    """Where a document stands in the order in which documents get one copy more; null if its rate is whole."""
    chance = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 40)) / float(1 << 40)
    part = _rate(max_rate) - F.floor(_rate(max_rate))
    return F.when(part > 0, F.least(F.floor(chance / part * (BINS / 2)), F.lit(BINS)).cast("int"))


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """A row for each source, with its tilt and ``cut``, the last bin whose documents get one copy more.

    ``sizes`` has ``source``, ``size`` and ``key`` of each document. It is read several times, so it should be a table.
    """
    plan = solve(sizes, saved(targets(sizes, weights, max_rate), "mix-targets"), max_rate)
    rated = _with_source(sizes, plan).withColumn("bin", _extra_bin(max_rate))
    bins = rated.groupBy("source", F.coalesce("bin", F.lit(-1)).alias("bin")).agg(
        F.sum(F.col("size") * F.floor(_rate(max_rate))).alias("whole"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("size")).otherwise(0)).alias("more"), F.first("target").alias("goal"))
    own = Window.partitionBy("source")
    left = F.col("goal") - F.sum("whole").over(own) - F.sum("more").over(own.orderBy("bin"))
    cuts = bins.withColumn("left", left).withColumn("none", left + F.sum("more").over(own.orderBy("bin"))).groupBy("source").agg(
        F.min_by("bin", F.abs("left")).alias("cut"), F.min(F.abs("left")).alias("off"), F.first("none").alias("none"))
    cuts = cuts.select(F.col("source").alias("c"), F.when(F.abs("none") < F.col("off"), -1).otherwise(F.col("cut")).alias("cut"))
    return saved(plan.join(cuts, F.col("source").eqNullSafe(F.col("c")), "left").drop("c"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame, max_rate: int = MAX_RATE) -> DataFrame:
    """``rows`` (``source``, ``size``, ``key`` and any other columns) with ``source_size``, ``target`` and ``copies``."""
    copies = F.floor(_rate(max_rate)) + F.coalesce(F.col("bin") <= F.col("cut"), F.lit(False)).cast("int")
    return (_with_source(rows, plan).withColumn("bin", _extra_bin(max_rate)).withColumn("copies", copies.cast("bigint"))
            .drop("bin", "cut", "tilt", "unit", "full"))


def mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """``sizes`` (``source``, ``size`` and ``key``) with ``source_size``, ``target`` and ``copies``."""
    return with_copies(sizes, plan_mix(sizes, weights, max_rate), max_rate)


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                    weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """The mix itself: each document as often as it is used, with its own columns and ``copy``, counted from 1.

    If the documents have a column of that name, the new one is called ``copy_``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(doc_id).alias("key"),
                       word_count(F.col(text)).alias("size"))
    plan = plan_mix(saved(rows.drop("row"), "document-sizes"), weights, max_rate)
    used = with_copies(rows, plan, max_rate).where("copies > 0")
    name = "copy"
    while name in [c.lower() for c in docs.columns]:
        name += "_"
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("number")).select(
        "row.*", F.col("number").alias(name))

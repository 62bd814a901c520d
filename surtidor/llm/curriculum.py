"""Mix document sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0 to 1. Its integral is
the source's share of all tokens; its shape says when they are wanted. A source
is read as a stream of its documents, repeated while the target asks for more.
A document that starts after x tokens of that stream is due when the source's
cumulative demand reaches x, so inverting the integral gives its position.

Running totals are taken inside small hash buckets and added up over two levels
of buckets, so a source holding most of the rows is spread over many tasks.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surtidor.llm.tables import stored, table, whole_text

# Weight over time as (time, weight) corners joined by straight lines; sources take them in turn.
# Their integrals are 1, 2 and 3: early, steady and late sources.
SCHEDULES = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 2.0), (1.0, 4.0)))
MOST_REPEATS = 3
_FAN = 1024


def schedule_weight(corners: tuple[tuple[float, float], ...]) -> float:
    """Integral of a weight schedule over its whole time."""
    return sum((t2 - t1) * (w1 + w2) / 2 for (t1, w1), (t2, w2) in pairwise(corners))


def schedule_time(corners: tuple[tuple[float, float], ...], share: Column) -> Column:
    """Time at which the schedule's integral reaches ``share`` (0 to 1) of its total."""
    wanted, done, out = share * schedule_weight(corners), 0.0, F.lit(float(corners[0][0]))
    for (t1, w1), (t2, w2) in pairwise(corners):
        # On a line from w1 to w2 the integral is quadratic; this root stays exact for flat lines.
        left = F.greatest(wanted - done, F.lit(0.0))
        root = F.sqrt(F.greatest(w1 * w1 + left * (2 * (w2 - w1) / (t2 - t1)), F.lit(0.0)))
        at = F.least(F.lit(float(t2)), t1 + F.coalesce(F.try_divide(2 * left, w1 + root), F.lit(0.0)))
        out = F.when(wanted >= done, at).otherwise(out)
        done += (t2 - t1) * (w1 + w2) / 2
    return out


def source_targets(sources: DataFrame, schedules: tuple = SCHEDULES, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Give each source (unnamed, source, source_size) its schedule and its target number of words.

    Targets share the total size by weight. None exceeds ``most_repeats`` times
    its source's size; what is cut off goes to the others by weight. Sources are
    filled in the order in which they reach that limit, so one pass settles all.
    """
    turn = (F.row_number().over(Window.orderBy("unnamed", "source")) - 1) % len(schedules)
    weight = F.element_at(F.array(*[F.lit(float(schedule_weight(s))) for s in schedules]), F.col("schedule") + 1)
    sized = sources.withColumn("schedule", turn).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    filled = Window.orderBy(F.col("most") / F.col("weight"), "unnamed", "source")
    onward, everything = filled.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(onward)
    levelled = sized.withColumn("level", level).withColumn("level", F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level")))
    # Past the first source below its limit, the level stays the same.
    common = F.first("level", ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, 0))
    return levelled.select("unnamed", "source", "source_size", "schedule", F.coalesce(common * F.col("weight"), "most").alias("target"))


def _stream_starts(sized: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source that come before each document in a fixed shuffled order."""
    source = ["unnamed", "source"]
    placed = sized.withColumn("h", F.xxhash64("id")).withColumn("b1", F.pmod("h", F.lit(_FAN))).withColumn("b2", F.pmod(F.shiftright("h", 20), F.lit(_FAN)))
    earlier = lambda keys, *order: Window.partitionBy(*source, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    fine = placed.groupBy(*source, "b1", "b2").agg(F.sum("size").alias("words"))
    coarse = fine.groupBy(*source, "b1").agg(F.sum("words").alias("words"))
    fine = fine.select(*source, "b1", "b2", F.sum("words").over(earlier(["b1"], "b2")).alias("s2"))
    coarse = coarse.select(*source, "b1", F.sum("words").over(earlier([], "b1")).alias("s1"))
    own = placed.withColumn("s3", F.sum("size").over(earlier(["b1", "b2"], "h", "id", "size")))
    total = sum((F.coalesce(c, F.lit(0)) for c in ("s1", "s2", "s3")), F.lit(0))
    return own.join(fine.join(coarse, [*source, "b1"]), [*source, "b1", "b2"]).withColumn("start", total).drop("h", "b1", "b2", "s1", "s2", "s3")


def training_positions(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    schedules: tuple = SCHEDULES,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """When each document is due: id, size, source_size, target, positions (one time per use, ascending).

    Sources take the schedules in turn by code point, the null source last.
    A document without words (null, empty, white space) has size 0 and takes
    nothing from a target. The order inside a source depends on the ids alone,
    so reruns agree. Rows that repeat an id are used like different documents.
    """
    words = F.regexp_count(whole_text(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    named = F.coalesce(F.col(source_col), F.lit(""))
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).isNull().alias("unnamed"), named.alias("source"), words.alias("size")), "sizes")
    targets = source_targets(sized.groupBy("unnamed", "source").agg(F.sum("size").alias("source_size")), schedules, most_repeats)
    due = _stream_starts(sized).join(targets, ["unnamed", "source"])
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + 1e-9)
    rest = F.col("target") - whole * F.col("source_size")
    uses = F.least(whole + (F.col("start") + F.col("size") / 2 < rest).cast("bigint"), F.lit(most_repeats)).cast("int")

    def time_of(use: Column) -> Column:
        share = F.coalesce(F.try_divide(use * F.col("source_size") + F.col("start"), "target"), F.lit(0.0))
        out = schedule_time(schedules[0], share)
        for k, corners in enumerate(schedules[1:], 1):
            out = F.when(F.col("schedule") == k, schedule_time(corners, share)).otherwise(out)
        return out

    times = F.when(uses > 0, F.transform(F.sequence(F.lit(0), F.greatest(uses - 1, F.lit(0))), time_of)).otherwise(F.array().cast("array<double>"))
    return due.select("id", "size", "source_size", "target", times.alias("positions"))


def in_training_order(docs: DataFrame, positions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as it is used, range-sorted by position."""
    due = positions.select(F.col("id").alias("_due_id"), F.explode("positions").alias("_due"))
    return docs.join(due, F.col(id_col).eqNullSafe(F.col("_due_id"))).orderBy("_due", "_due_id").drop("_due", "_due_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's part in the mix, in training order (unused documents last)."""
    due = training_positions(table(spark, folder, "documents"))
    taken = F.col("size") * F.size("positions")
    first = F.try_element_at("positions", F.lit(1))
    return due.orderBy(first.asc_nulls_last(), "id").select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "positions")

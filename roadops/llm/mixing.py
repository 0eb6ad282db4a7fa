"""Mix sources of documents to target weights without repeating any source too often.

Every source gets its share of the mix by weight, but at most ``max_epochs`` times its own
size; what is cut off is shared again among the rest by weight.  The result is one water
level: a source gets ``level * weight`` or its cap, whichever is less, and the level fills the
mix.  With the sources in order of the level at which they reach their cap, prefix sums give it
directly, so nothing is iterated.

A source's target is then met with whole repetitions of all its documents and one seeded
fraction of them.  The fraction is cut on hashed slots of each source: slot sizes are summed
before they are shuffled, and each slot in turn is taken if it still fits, so that a very long
document does not keep out those after it.  No source is ever sorted or gathered, however large
it is; only its slots are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadops.llm.texts import WORD, keeps_names

SLOTS = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``weight`` for each distinct source: the given weights in turn, by code point, NULL last."""
    turn = Window.orderBy(F.col(source_col).asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select(source_col).distinct().select(
        source_col, F.get(table, F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights)))).alias("weight"))


def capped_targets(sizes: DataFrame, total: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """``target`` for each row of (``source_size``, ``weight``): capped water-filling.

    ``total`` is the size of the mix, by default that of all sources.  If all caps together are
    smaller, every source gets its cap.  A source of size 0, or of weight 0 or NULL, gets 0.
    The table has one row for each source.
    """
    usable = (F.col("source_size") > 0) & (F.coalesce(F.col("weight"), F.lit(0.0)) > 0)
    rows = sizes.select("*", (max_epochs * F.col("source_size").cast("double")).alias("_cap"),
                        F.when(usable, F.col("weight").cast("double")).otherwise(0.0).alias("_w"))
    everything = Window.partitionBy()
    rows = rows.select("*", (F.lit(float(total)) if total is not None else
                             F.sum(F.col("source_size").cast("double")).over(everything)).alias("_total"))
    by_level = Window.orderBy(F.when(F.col("_w") > 0, F.col("_cap") / F.col("_w")).asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)), F.sum("_w").over(rest))
    rows = rows.select("*", level.alias("_level"))
    fits = F.when((F.col("_w") > 0) & (F.col("_level") * F.col("_w") <= F.col("_cap")), F.col("_level"))
    rows = rows.select("*", F.max(fits).over(everything).alias("_water"))
    target = F.when(F.col("_w") <= 0, 0.0).when(F.col("_water").isNull(), F.col("_cap")).otherwise(
        F.least(F.col("_cap"), F.col("_water") * F.col("_w")))
    return rows.select(*sizes.columns, target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: float = 3.0,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``weights`` holds (``source_col``, ``weight``), one row for each source; a source without a
    row weighs nothing.  ``size`` counts the words of a text, ``copies`` says how often the
    document enters the mix, and ``taken`` is the product of both.  NULL is a source like any
    other.  The same rows and seed give the same mix, however the rows are partitioned; equal
    rows share their fate.  Input columns with an output's name are replaced.
    """
    named = weights.select(F.col(source_col).alias("_weighed"), F.col("weight").cast("double").alias("weight"))
    return _mixed(docs, named, total, max_epochs, seed, id_col, text_col, source_col)


@keeps_names
def _mixed(docs: DataFrame, weights: DataFrame, total: float | None, max_epochs: float, seed: int, id_col: str,
           text_col: str, source_col: str) -> DataFrame:
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SLOTS)).cast("int")
    sized = docs.select("*", word_count(text_col).alias("size"), slot.alias("_slot"))
    slots = (docs.select(F.col(source_col).alias("_source"), word_count(text_col).alias("size"), slot.alias("_slot"))
             .groupBy("_source", "_slot").agg(F.sum("size").alias("_slot_size")))

    per_source = slots.groupBy("_source").agg(F.sum("_slot_size").alias("source_size"))
    targets = capped_targets(
        per_source.join(weights, F.col("_source").eqNullSafe(F.col("_weighed")), "left").drop("_weighed"), total, max_epochs)

    t = targets.select(F.col("_source").alias("_of"), "source_size", "target",
                       F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int").alias("_whole"))
    left = (F.col("target") - F.col("_whole") * F.col("source_size")).cast("double")
    lists = slots.groupBy("_source").agg(F.array_sort(F.collect_list(F.struct("_slot", "_slot_size"))).alias("_slots"))
    rows = t.join(lists, F.col("_of").eqNullSafe(F.col("_source"))).withColumn("_left", left)

    # One more copy goes to the documents of every slot that fits into what whole copies and the
    # slots before it leave, and of the one other slot that comes nearest to filling the gap.
    start = F.struct(F.col("_left").alias("gap"), F.array().cast("array<boolean>").alias("fits"))
    rows = rows.withColumn("_filled", F.aggregate("_slots", start, lambda done, s: F.struct(
        (done["gap"] - F.when(s["_slot_size"] <= done["gap"], s["_slot_size"]).otherwise(0)).alias("gap"),
        F.array_append(done["fits"], s["_slot_size"] <= done["gap"]).alias("fits"))))
    rows = rows.select("_of", "source_size", "target", "_whole", F.col("_filled.gap").alias("_gap"),
                       F.arrays_zip("_slots", F.col("_filled.fits").alias("fits")).alias("_slots"))
    off = F.transform(F.filter("_slots", lambda s: ~s["fits"]), lambda s: F.struct(
        F.abs(s["_slots"]["_slot_size"] - F.col("_gap")).alias("off"), s["_slots"]["_slot"].alias("slot")))
    rows = rows.withColumn("_nearest", F.array_min(off))
    cuts = rows.select("_of", "source_size", "target", "_whole", "_gap", "_nearest", F.explode("_slots").alias("_s")).select(
        "_of", "source_size", "target", "_whole", F.col("_s._slots._slot").alias("_own"),
        (F.col("_s.fits") | F.coalesce((F.col("_nearest.slot") == F.col("_s._slots._slot")) & (
            F.col("_nearest.off") < F.col("_gap")), F.lit(False))).alias("_again"))
    copies = F.col("_whole") + F.col("_again").cast("int")
    # Documents are dealt out by source and slot, so the largest source is no single task's.
    same = F.col(source_col).eqNullSafe(F.col("_of")) & (F.col("_slot") == F.col("_own"))
    return (sized.join(cuts, same, "left")
            .select(*docs.columns, "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken")))

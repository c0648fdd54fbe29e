"""Mix sources to target weights with a low-discrepancy schedule.

The documents of a source, in a shuffled but repeatable order, are one stream of
words that starts over at its end and stops at the source's target. The stream is
cut into blocks of equal length, of which only the last may be shorter. The sources
lie side by side on a line, each as wide as it has blocks. Slot after slot, the next
golden-ratio point falls on this line and picks the source it hits, and the n-th slot
of a source takes its n-th block. So every stretch of the mix holds each source in
proportion to its target. The points are those of a Fibonacci lattice, which hits each
place of the line exactly once, so the whole mix meets every target to the word,
however small the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import if_small, running_total, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
MOST_WORDS = 250     # of a block; a stretch of the mix is off by a few blocks of each source
NEAR = 64          # places of the line that are looked up together
STRETCH = 1 << 20  # slots that are numbered together


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source of (source, size): source_size, target, total of all sizes, and the source's number.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``repeats`` times the source's size, and the rest is shared by weight
    among the others until none is above. There is one row per source, so the
    ordered sums here run over the list of sources, not over documents.
    """
    n = len(weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                                         ((F.row_number().over(by_name) - 1) % n + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
               .withColumn("total", F.sum("source_size").over(Window.partitionBy())))
    # Capped sources are a prefix in the order of cap / weight; the first that
    # stays below its cap fixes the words per unit of weight for the rest.
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.col("total") - capped) / open_weight)
    free = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(Window.partitionBy())
    sources = sources.withColumn("target", F.least("cap", F.coalesce(level["level"], F.lit(0.0)) * F.col("weight")))
    return sources.select("source", "source_size", "target", "total", F.row_number().over(by_name).alias("number"))


def scheduled_slots(lines: DataFrame, blocks: int) -> DataFrame:
    """(number, nth, slot): the slot of each source's n-th block, for ``lines`` of (number, begin, end) that cover 0 to ``blocks``."""
    step, points = 1, 1
    while points < blocks:
        step, points = points, step + points
    point = (F.col("id").cast("decimal(19,0)") * F.lit(step).cast("decimal(18,0)") % F.lit(points).cast("decimal(18,0)")).cast("long")
    hits = lines.sparkSession.range(points).select(F.col("id").alias("slot"), point.alias("point")).where(F.col("point") < blocks)
    near = lines.where("end > begin").withColumn("near", F.explode(F.sequence(F.floor(F.col("begin") / NEAR), F.floor((F.col("end") - 1) / NEAR))))
    hits = (hits.withColumn("near", F.floor(F.col("point") / NEAR)).join(near, "near").where("point >= begin and point < end")
            .select("number", "slot", F.floor(F.col("slot") / STRETCH).alias("stretch")))
    counts = hits.groupBy("number", "stretch").agg(F.count("*").alias("n"))
    before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("number", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot"))
    return (hits.withColumn("rank", rank).join(earlier, ["number", "stretch"])
            .select("number", (F.col("earlier") + F.col("rank") - 1).alias("nth"), "slot"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
                slots: int = 200_000, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Mix documents (``key``, source, text) to the target weights.

    Returns the documents as (key, source, size, source_size, target, taken) and the
    pieces of the mix as (slot, key, source, from_word, to_word), to be read in slot
    order; the pieces of one block share a slot. There are about ``slots`` blocks, or
    more where these would be longer than ``MOST_WORDS``. ``taken`` counts the words of
    all of a document's pieces; no word is taken more than ``repeats`` times. Null texts and sources are allowed: a null
    text has no words, null sources are one source. Rows that repeat are separate
    documents. Without any words, nothing is taken.
    """
    sized = written(docs.select(F.col(key).alias("id"), "source", word_count(F.col("text")).alias("size"),
                                F.xxhash64("text").alias("content"), F.monotonically_increasing_id().alias("entry")), "source_mix")
    targets = written(source_targets(sized, weights, repeats), "source_mix")
    block = F.least(F.lit(MOST_WORDS), F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(slots))))
    end = F.sum(F.ceil(F.col("quota") / F.col("block"))).over(Window.orderBy("number"))
    targets = written(targets.withColumns({"block": block, "quota": F.round("target").cast("long")}).withColumn("end", end)
                      .withColumn("begin", F.col("end") - F.ceil(F.col("quota") / F.col("block"))), "source_mix")
    planned = scheduled_slots(targets.select("number", "begin", "end"), targets.agg(F.max("end")).first()[0] or 0)
    blocks = targets.select(F.col("source").alias("of"), "number", "source_size", "target", "block", "quota")
    placed = (running_total(sized, ["source"], ["id", "content"], F.col("size"), "since", ["entry"])
              .join(if_small(blocks), F.col("source").eqNullSafe(F.col("of"))))
    block = F.col("block")
    # A document lies once in each turn over its source, from ``first`` to ``until`` in the stream.
    parts = (placed.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .withColumn("first", F.col("turn") * F.col("source_size") + F.col("since")).where("first < quota")
             .withColumn("until", F.least(F.col("first") + F.col("size"), F.col("quota")))
             .withColumn("nth", F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((F.col("until") - 1) / block)))))
    pieces = parts.join(planned, ["number", "nth"]).select(
        "slot", "entry", F.col("id").alias(key), "source", F.greatest(F.lit(0), F.col("nth") * block - F.col("first")).alias("from_word"),
        (F.least("until", (F.col("nth") + 1) * block) - F.col("first")).alias("to_word"))
    taken = pieces.groupBy("entry").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    result = (placed.join(taken, "entry", "left")
              .select(F.col("id").alias(key), "source", "size", "source_size", "target",
                      F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return result, pieces.drop("entry")

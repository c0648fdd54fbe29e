"""Per-key ordered sequences that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(asset_id)`` sends every reading of an asset to one task;
when one compressor holds a third of the fleet's readings that task does a third of
the work. Here rows are first numbered within their key without ever gathering a
whole key:

1. rows are ranked inside (key, time slice) groups, whose size is bounded by the
   slice width rather than by the key's total row count;
2. the row count of each slice is summed over the earlier slices of its key (a
   small table: one row per key and slice) to give each slice an offset;
3. position = offset + rank within slice.

Row frames of fixed width then run over fixed-size chunks of positions
(``pos div chunk_rows``); each chunk receives copies of the few neighbouring rows
its frames reach into, so results are exact while no task holds more than
``chunk_rows`` plus the frame width.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import col

# Rows per chunk of a key's sequence; bounds the rows of one window task.
DEFAULT_CHUNK_ROWS = 250_000
# Width of the time slices used to number rows (one hour, in microseconds).
DEFAULT_SLICE_MICROS = 3_600_000_000

POS = "_pos"


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                slice_micros: int = DEFAULT_SLICE_MICROS) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within its key in ``order``.

    ``order`` must be a total order within a key, led by a timestamp column.
    """
    keys, order = list(keys), list(order)
    lead = F.col(order[0])
    # NULL lead times form their own first slice, as NULLs sort first.
    sl = F.coalesce(F.floor(F.unix_micros(lead) / F.lit(slice_micros)).cast("long"), F.lit(-(2 ** 62)))
    ranked = (df.withColumn("_slice", sl)
              .withColumn("_lrn", F.row_number().over(
                  Window.partitionBy(*keys, "_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order])) - 1))
    counts = ranked.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_slice").asc_nulls_first())
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"),
    ).drop("_n")
    joined = ranked.join(offsets, on=[*keys, "_slice"], how="inner")
    return joined.withColumn(POS, (F.col("_off") + F.col("_lrn")).cast("long")).drop("_slice", "_lrn", "_off")


def _with_context(df: DataFrame, before: int, after: int, chunk_rows: int) -> DataFrame:
    """Copy the rows a frame of ``before``/``after`` rows reaches across a chunk edge."""
    c = F.lit(chunk_rows)
    chunk = F.floor(F.col(POS) / c).cast("long")
    offset = F.pmod(F.col(POS), c)
    copies = [F.struct(chunk.alias("_part"), F.lit(True).alias("_own"))]
    if before > 0:
        copies.append(F.when(offset >= chunk_rows - before,
                             F.struct((chunk + 1).alias("_part"), F.lit(False).alias("_own"))))
    if after > 0:
        copies.append(F.when((offset < after) & (chunk > 0),
                             F.struct((chunk - 1).alias("_part"), F.lit(False).alias("_own"))))
    arr = F.filter(F.array(*copies), lambda x: x.isNotNull())
    return df.withColumn("_copy", F.explode(arr)).select("*", "_copy._part", "_copy._own").drop("_copy")


def windowed(df: DataFrame, keys: Sequence[str], before: int, after: int,
             build: Callable[[Window, Window], dict[str, Column]],
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Evaluate window columns over a numbered sequence (see :func:`number_rows`).

    ``build(framed, ordered)`` returns new columns; ``framed`` is the row frame
    ``[-before, +after]`` and ``ordered`` the same ordering without a frame (for
    ``lag``/``lead``). Lags must not reach further than ``before`` rows back.
    """
    if chunk_rows <= max(before, after):
        raise ValueError("chunk_rows must exceed the frame width")
    keys = list(keys)
    ctx = _with_context(df, before, after, chunk_rows)
    ordered = Window.partitionBy(*keys, "_part").orderBy(POS)
    framed = ordered.rowsBetween(-before, after)
    cols = build(framed, ordered)
    out = ctx.withColumns(cols)
    # A lag that would step past the chunk's first position into the previous key
    # segment is impossible: positions restart at 0 per key and chunk 0 has no copies before it.
    return out.where(F.col("_own")).drop("_part", "_own")


def carry_forward(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Replace each NULL by the nearest earlier non-null value of the same key."""
    keys = list(keys)
    part = F.floor(F.col(POS) / F.lit(chunk_rows)).cast("long")
    d = df.withColumn("_part", part)
    w_local = Window.partitionBy(*keys, "_part").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    local = d.withColumns({c: F.last(c, ignorenulls=True).over(w_local) for c in columns})
    # Last non-null value of each chunk, then carried across chunks of the key (small table).
    tails = d.groupBy(*keys, "_part").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(c) for c in columns])
    w_chunks = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, "_part", *[F.last(c, ignorenulls=True).over(w_chunks).alias(f"_carry_{c}")
                                           for c in columns])
    out = local.join(carry, on=[*keys, "_part"], how="left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in columns}).drop(
        "_part", *[f"_carry_{c}" for c in columns])


def runs(df: DataFrame, keys: Sequence[str], flag: Column, value: str, min_length: int,
         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Maximal runs of consecutive positions where ``flag`` holds, of at least ``min_length`` rows.

    Returns key columns, ``start_idx``, ``end_idx``, ``length`` and ``min_value``.
    Uses gaps and islands: within a run, position minus the count of flagged rows
    before it is constant. The count is a chunk-local running sum plus a carry of
    earlier chunks, so no key is gathered in one task.
    """
    keys = list(keys)
    d = (df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
         .withColumn("_part", F.floor(F.col(POS) / F.lit(chunk_rows)).cast("long")))
    flagged = d.where("_flag")
    w_local = Window.partitionBy(*keys, "_part").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("_cum", F.count(F.lit(1)).over(w_local))
    per_chunk = flagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    w_chunks = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_part", F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).alias("_carry"))
    grouped = (local.join(carry, on=[*keys, "_part"], how="left")
               .withColumn("_island", F.col(POS) - (F.col("_cum") + F.col("_carry"))))
    return (grouped.groupBy(*keys, "_island")
            .agg(F.min(POS).cast("int").alias("start_idx"), F.max(POS).cast("int").alias("end_idx"),
                 F.count(F.lit(1)).cast("int").alias("length"), F.min(value).alias("min_value"))
            .where(F.col("length") >= min_length).drop("_island"))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the row greatest in ``order`` (a partial aggregate, skew-safe)."""
    keys = list(keys)
    ordering = F.struct(*[col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering)
    return df.groupBy(*keys).agg(picked.alias("_last")).select(*keys, "_last.*")

"""Written intermediate tables, running totals over large groups, and connected components."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.session import bound_batches, ensure_utc, run_folder, ship_package
from plantpulse.sources.tables import table_path


# Folders of the tables that the operator at work has written, if it removes them at its end.
_WORK: ContextVar[list[str] | None] = ContextVar("work tables", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that lost executors cost no recomputation."""
    ship_package(df.sparkSession)
    path = run_folder(df.sparkSession, name)
    if (work := _WORK.get()) is not None:
        work.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_table(name: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Makes a function write the DataFrame that it returns, and then remove the tables written on the way there."""
    def decorate(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(build)
        def run(*args, **kwargs) -> DataFrame:
            work: list[str] = []
            outer = _WORK.set(work)
            try:
                made = build(*args, **kwargs)
                _WORK.reset(outer)
                result = written(made, name)
            except BaseException:
                if _WORK.get() is work:
                    _WORK.reset(outer)
                raise
            jvm, conf = result.sparkSession._jvm, result.sparkSession._jsc.hadoopConfiguration()
            for path in work:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
            return result
        return run
    return decorate


def if_small(df: DataFrame, most: int = 100_000) -> DataFrame:
    """Marks a written table of up to ``most`` short rows for a broadcast; a larger one joins by a shuffle."""
    return F.broadcast(df) if df.count() <= most else df


def row_key(*columns: str) -> Column:
    """Identifies a row by its content; only rows that repeat in full share a key."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00null")) for c in columns])


def running_total(df: DataFrame, groups: list[str], order: list[str], value: Column, name: str,
                  ties: list[str], buckets: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows of a group are taken by a hash of the ``order`` columns first and by
    those columns second, so the order is shuffled but repeatable; ``ties`` orders
    rows that are equal in them. A group is
    summed in ``buckets`` parts side by side and only one total per part is
    carried over; a group with most of the rows does not meet in one task.
    """
    part, own = f"__{name}_part", f"__{name}_value"
    df = df.withColumn(part, F.pmod(F.xxhash64(*order, F.lit(11)), F.lit(buckets))).withColumn(own, value)
    sums = df.groupBy(*groups, part).agg(F.sum(own).alias("__sum"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("__before", F.coalesce(F.sum("__sum").over(before), F.lit(0))).drop("__sum")
    for c in groups:
        sums = sums.withColumnRenamed(c, f"__g_{c}")
    sums = sums.withColumnRenamed(part, "__g_part")
    same = F.col(part) == F.col("__g_part")
    for c in groups:
        same = same & F.col(c).eqNullSafe(F.col(f"__g_{c}"))
    inner = Window.partitionBy(*groups, part).orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(name, F.coalesce(F.sum(own).over(inner), F.lit(0)))
    return (out.join(sums, same, "left").withColumn(name, F.col(name) + F.col("__before"))
            .drop(part, own, "__before", "__g_part", *[f"__g_{c}" for c in groups]))


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of the undirected edges (a, b): one row (node, component), the smallest node reachable.

    Each round points the neighbours of every node to the smallest one among
    them, first for larger neighbours, then for smaller ones, until nothing
    changes. A round writes its edges to the shared folder.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), name)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a != b").distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        edges = written(smaller.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
                        .unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def in_blocks(df: DataFrame, group: str, size: str, member: str, most: int) -> DataFrame:
    """Copy rows to blocks so that any two rows of a group meet in one block of at most about 2 * ``most`` rows.

    A group of up to ``most`` rows is one block. A larger one is cut into parts
    by a hash of ``member``, and each pair of parts makes a block. Adds the
    columns ``block_i`` and ``block_j``, and ``block_own``, the row's own part.
    """
    parts = F.ceil(F.col(size) / F.lit(most)).cast("int")
    mine = F.pmod(F.xxhash64(F.col(member), F.lit(3)), parts).cast("int")
    df = df.withColumn("__parts", parts).withColumn("__mine", mine)
    other = F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))
    return (df.withColumn("__other", other)
            .withColumn("block_i", F.least("__mine", "__other")).withColumn("block_j", F.greatest("__mine", "__other"))
            .withColumnRenamed("__mine", "block_own").drop("__parts", "__other"))


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A collection table by its name under the folder ``sf_dir``."""
    ensure_utc(spark)
    bound_batches(spark)
    ship_package(spark)
    return spark.read.parquet(table_path(sf_dir, name))

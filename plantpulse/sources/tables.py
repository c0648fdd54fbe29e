"""Reading the store tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantpulse.session import bound_batches, ensure_utc, ship_package
from plantpulse.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read store table ``name`` from ``base`` with its declared schema.

    The declared schema keeps column types stable whatever the writer chose and
    lets the Parquet scan prune columns and push filters.
    """
    ensure_utc(spark)
    bound_batches(spark)
    ship_package(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Store:
    """Lazy accessors for the tables of one store folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

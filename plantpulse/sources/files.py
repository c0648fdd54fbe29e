"""File sources and sinks: the public reading CSV, files chosen by suffix, Arrow IPC folders, table scans and writes.

Every reader is a Spark data source, so files are split across tasks and the
declared or stated schema is applied at the scan; nothing is read on the driver
except, for Arrow files without a given schema, the schema of one file.
"""

from __future__ import annotations

import os
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from plantpulse.sources.tables import Store

# Column names of the public machine-failure reading CSV and the names used here, in file order.
SENSOR_CSV_COLUMNS = (
    ("UDI", "uid"),
    ("Product ID", "product_id"),
    ("Type", "type"),
    ("Air temperature [K]", "air_temp_K"),
    ("Process temperature [K]", "process_temp_K"),
    ("Rotational speed [rpm]", "rotational_speed_rpm"),
    ("Torque [Nm]", "torque_Nm"),
    ("Tool wear [min]", "tool_wear_min"),
    ("Machine failure", "machine_failure"),
    ("TWF", "TWF"),
    ("HDF", "HDF"),
    ("PWF", "PWF"),
    ("OSF", "OSF"),
    ("RNF", "RNF"),
)

_CSV_TYPES = {"uid": "long", "product_id": "string", "type": "string", "machine_failure": "int",
              "TWF": "int", "HDF": "int", "PWF": "int", "OSF": "int", "RNF": "int"}


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed reading CSV (file or folder): columns that are present are renamed and typed; a malformed
    row keeps NULLs in its bad fields (permissive parsing)."""
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    known = dict(SENSOR_CSV_COLUMNS)
    cols = []
    for c in raw.columns:
        name = known.get(c, c)
        typ = _CSV_TYPES.get(name, "double") if c in known else "string"
        cols.append(F.col(f"`{c}`").try_cast(typ).alias(name))
    return raw.select(*cols)


def _opened(path: str) -> pa.NativeFile:
    """A file by its Spark path, which may hold signs that a URI must escape."""
    fs, inner = pafs.FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.open_input_file(inner)


def arrow_file_schema(spark: SparkSession, path: str) -> T.StructType:
    """The Spark schema of the first Arrow IPC file under ``path``, read from that file's footer only."""
    first = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path").orderBy("path").first())
    if first is None:
        raise FileNotFoundError(path)
    with _opened(first["path"]) as src:
        return from_arrow_schema(pa.ipc.open_file(src).schema)


def read_feather(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A folder of Arrow IPC (Feather v2) files, each file read by one task, one record batch after the other.

    The files must lie where Arrow can open them.
    """
    schema = schema or arrow_file_schema(spark, path)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")

    def decode(batches):
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with _opened(name) as source:
                    reader = pa.ipc.open_file(source)
                    for i in range(reader.num_record_batches):
                        yield reader.get_batch(i)

    return files.mapInArrow(decode, schema)


def read_by_extension(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV, TSV, Parquet, JSON or Arrow IPC chosen by the path's suffix; any other suffix is an error."""
    suffix = os.path.splitext(path.rstrip("/"))[1].lower()
    if suffix == ".csv":
        return spark.read.options(**{"header": True, **options}).csv(path)
    if suffix == ".tsv":
        return spark.read.options(**{"header": True, "sep": "\t", **options}).csv(path)
    if suffix == ".parquet":
        return spark.read.options(**options).parquet(path)
    if suffix == ".json":
        return spark.read.options(**{"multiLine": True, **options}).json(path)
    if suffix in (".feather", ".arrow"):
        return read_feather(spark, path)
    raise ValueError(f"unsupported file type {suffix!r}: {path}")


def scan_table(spark: SparkSession, base: str, table: str, asset_id: str | None = None, where: str | None = None,
               limit: int | None = None) -> DataFrame:
    """A store table, filtered by ``where`` if given (it replaces the asset filter), else by ``asset_id``;
    the filter reaches the Parquet scan. ``limit`` caps the rows when asked for."""
    df = getattr(Store(spark, base), table)
    if where:
        df = df.where(where)
    elif asset_id is not None:
        df = df.where(F.col("asset_id") == asset_id)
    return df.limit(limit) if limit else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite a stage output as Parquet, CSV (with a header) or JSON lines; returns the path."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path

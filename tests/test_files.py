"""Table scans push their filter to Parquet; stage outputs round-trip through every format."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantpulse.sources import files
from plantpulse.sources.tables import Store


def test_scan_filter_reaches_parquet(spark, tiny):
    log = Store(spark, tiny).sensor_log
    asset = log.groupBy("asset_id").count().orderBy("count", ascending=False).first()["asset_id"]
    df = files.scan_table(spark, tiny, "sensor_log", asset_id=asset)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "asset_id" in plan
    assert df.count() == log.where(log.asset_id == asset).count()
    assert files.scan_table(spark, tiny, "sensor_log", asset_id=asset, where="torque_Nm > 50").count() == \
        log.where("torque_Nm > 50").count()
    assert files.scan_table(spark, tiny, "health_scores", limit=5).count() == 5


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_table_round_trip(spark, tiny, fmt):
    df = Store(spark, tiny).recommendations.select("rec_id", "asset_id", "priority")
    path = files.write_table(df, os.path.join(tempfile.mkdtemp(prefix="write-test-"), f"recs.{fmt}"), fmt)
    back = files.read_by_extension(spark, path, **({"multiLine": False} if fmt == "json" else {}))
    got = sorted((int(r["rec_id"]), r["asset_id"], r["priority"]) for r in back.collect())
    want = sorted((r["rec_id"], r["asset_id"], r["priority"]) for r in df.collect())
    assert got == want


def test_arrow_files_are_read_batch_by_batch(spark, tmp_path):
    table = pa.table({"uid": range(25), "torque_Nm": [i / 2 for i in range(25)]})
    with pa.ipc.new_file(str(tmp_path / "part one.arrow"), table.schema) as out:
        out.write_table(table, max_chunksize=10)
    df = files.read_feather(spark, str(tmp_path))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "content" not in buf.getvalue()  # a file's bytes are not passed on as one value
    assert sorted(map(tuple, df.collect())) == [(i, i / 2) for i in range(25)]


def test_long_captures_reach_python_in_small_batches(spark, tiny):
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    Store(spark, tiny).vibration_captures
    long = spark.range(0, 2000, 1, 1).select(F.array_repeat(F.col("id").cast("double"), 1 << 10).alias("samples"))
    found = [r["rows"] for r in long.mapInArrow(rows, "rows long").collect()]
    assert sum(found) == 2000 and max(found) * 8192 <= 9_000_000

"""Streaming jobs reach the batch results whatever the batch sizes, and survive restarts."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from berthwise.plans import calls, pages, vessels
from berthwise.sources import tables
from berthwise.streaming import jobs


def _write_chunks(spark, df, folder: str, parts: int, first: int, last: int) -> None:
    """Write chunks first..last-1 of ``df`` (split by a hash of all columns) as separate files."""
    chunked = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for c in range(first, last):
        chunked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_current_calls_stream_restarts_to_the_batch_result(spark, odd_dir, scratch):
    records = tables.call_records(spark, odd_dir)
    source = os.path.join(scratch, "source")
    state = jobs.StreamState(spark, os.path.join(scratch, "state"))
    _write_chunks(spark, records, source, 4, 0, 2)
    jobs.keep_current_calls(spark, source, state, max_files=1)
    _write_chunks(spark, records, source, 4, 2, 4)
    jobs.keep_current_calls(spark, source, state, max_files=1)
    version = state.table("current").current_version()
    jobs.keep_current_calls(spark, source, state, max_files=1)
    assert state.table("current").current_version() == version
    got = _sorted(state.table("current").read(tables.CALL_RECORDS), ["call_id"])
    want = _sorted(calls.current_calls(records), ["call_id"])
    assert list(got["call_id"]) == list(want["call_id"])
    assert (got["recorded_at"].values == want["recorded_at"].values).all()


def test_daily_berth_time_stream_follows_corrections(spark, odd_dir, scratch):
    records = tables.call_records(spark, odd_dir)
    source = os.path.join(scratch, "source")
    state = jobs.StreamState(spark, os.path.join(scratch, "state"))
    _write_chunks(spark, records, source, 3, 0, 3)
    jobs.keep_daily_berth_time(spark, source, state, max_files=1)
    got = _sorted(state.table("daily").read(jobs.DAILY), ["terminal_name", "day"])
    want = _sorted(jobs.daily_figures(calls.current_calls(records)), ["terminal_name", "day"])
    assert len(got) == len(want)
    assert (got["calls"].values == want["calls"].values).all()
    assert (got["with_time"].values == want["with_time"].values).all()
    pd.testing.assert_series_equal(got["mean_time_at_berth"], want["mean_time_at_berth"], check_names=False)


def test_vessel_page_stream_matches_batch_extraction(spark, odd_dir, scratch):
    stored = tables.vessel_pages(spark, odd_dir)
    source = os.path.join(scratch, "source")
    state = jobs.StreamState(spark, os.path.join(scratch, "state"))
    _write_chunks(spark, stored, source, 3, 0, 3)
    jobs.keep_vessel_pages(spark, source, tables.vessel_particulars(spark, odd_dir), state, max_files=1)
    cells = state.table("cells").read()
    want_cells = pages.extract_cells(stored)
    assert cells.exceptAll(want_cells).count() == 0 and want_cells.exceptAll(cells).count() == 0
    registry = vessels.registry_view(state.table("registry").read())
    want = vessels.merge_vessel_particulars(spark, odd_dir)
    assert registry.exceptAll(want).count() == 0 and want.exceptAll(registry).count() == 0


def test_daily_stream_keeps_null_terminals_and_moves_corrected_calls(spark, scratch):
    import datetime as dt

    # made-up call versions: call 2 has no terminal, call 3 is corrected onto another day, a late old version of call 1
    def row(call_id, terminal, day, hours, recorded_hour):
        return (
            call_id, 9000001, "B1", terminal, dt.datetime(2024, 5, day, 8), hours, hours + 1.0, "Bulk", "Dry",
            100.0, 10.0, "Lisbon", None, dt.datetime(2024, 6, 1, recorded_hour),
        )

    batches = [
        [row(1, "T1", 1, 5.0, 1), row(2, None, 1, 7.0, 1), row(3, "T1", 1, 9.0, 1)],
        [row(3, "T1", 2, 4.0, 2), row(2, None, 1, 8.0, 2)],
        [row(1, "T1", 3, 1.0, 0)],
    ]
    source = os.path.join(scratch, "source")
    state = jobs.StreamState(spark, os.path.join(scratch, "state"))
    for rows in batches:
        spark.createDataFrame(rows, tables.CALL_RECORDS).coalesce(1).write.mode("append").parquet(source)
        jobs.keep_daily_berth_time(spark, source, state, max_files=1)
    got = _sorted(state.table("daily").read(jobs.DAILY).fillna({"terminal_name": "-"}), ["terminal_name", "day"])
    every = spark.createDataFrame([r for rows in batches for r in rows], tables.CALL_RECORDS)
    want = _sorted(jobs.daily_figures(calls.current_calls(every)).fillna({"terminal_name": "-"}), ["terminal_name", "day"])
    assert list(zip(got["terminal_name"], got["day"], got["calls"])) == list(zip(want["terminal_name"], want["day"], want["calls"]))
    pd.testing.assert_series_equal(got["max_time_at_berth"], want["max_time_at_berth"], check_names=False)
    assert len(got) == 3

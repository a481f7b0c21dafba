"""Structured Streaming jobs that keep the port's derived tables current.

Each job reads a stored table as a file stream, applies every micro-batch to
persistent tables with ``foreachBatch`` and records its progress in a checkpoint
folder, so a stopped job resumes where it left off. Batches are merged with
newest-wins upserts, which are idempotent: a batch replayed after a failure
changes nothing, so restarts bring neither losses nor doubles. No watermark is
used: a correction or a late row is applied however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwise.functions.dates import utc_day
from berthwise.operators.latest import latest_per_key
from berthwise.operators.store import VersionedTable, in_groups, replace_groups, rows_for, upsert_latest
from berthwise.plans import calls as calls_plan
from berthwise.plans import pages as pages_plan
from berthwise.plans import vessels as vessels_plan
from berthwise.plans import weather as weather_plan
from berthwise.session import state_path
from berthwise.sources import tables

CALL_KEY = ["call_id"]
CALL_ORDER = ["recorded_at"]

DAILY = T.StructType(
    [
        T.StructField("terminal_name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("calls", T.LongType()),
        T.StructField("with_time", T.LongType()),
        T.StructField("mean_time_at_berth", T.DoubleType()),
        T.StructField("max_time_at_berth", T.DoubleType()),
    ]
)


def table_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over ``source``, a folder of Parquet files or one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = source.rstrip("/")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # the file source lists folders; a one-file glob names a single stored file
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_stream(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, continuous: str | None = None):
    """Start ``apply`` on every micro-batch; with no ``continuous`` interval, process what is there and stop."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=continuous) if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


# keys the streamed tables are bucketed by, so each batch rewrites only the buckets it touches;
# the per-day table (one row per terminal and day) and the reject tables are small and stay whole
TABLE_KEYS = {
    "current": CALL_KEY,
    "by_day": ["terminal_name", "day"],
    "scores": ["call_id"],
    "quarantine": ["call_id"],
    "flat": ["response_id"],
    "rejects": [],
    "cells": ["page_id"],
    "registry": ["imo_number"],
}


class StreamState:
    """Folders of one streaming job: its checkpoint and its output tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", TABLE_KEYS.get(name))


def stream_state(spark: SparkSession, data_dir: str, job: str) -> StreamState:
    return StreamState(spark, state_path(spark, data_dir, "streams", job))


# ---------------------------------------------------------------- current calls


def keep_current_calls(spark: SparkSession, source: str, state: StreamState, max_files: int | None = None, continuous: str | None = None):
    """Upsert every batch of call records into the ``current`` table (newest recorded_at per call)."""
    current = state.table("current")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(current, batch, CALL_KEY, CALL_ORDER)

    return run_stream(table_stream(spark, source, tables.CALL_RECORDS, max_files), apply, state.checkpoint, continuous)


def stream_current_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call records into the current-calls table and return the table."""
    state = stream_state(spark, data_dir, "current_port_calls")
    keep_current_calls(spark, tables.table_path(data_dir, "call_records"), state)
    return state.table("current").read_or_empty(tables.CALL_RECORDS)


# ---------------------------------------------------------------- daily berth time per terminal


# the per-day index of current calls: the columns the daily figures need
BY_DAY = T.StructType(
    [
        T.StructField("terminal_name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("time_at_berth", T.DoubleType()),
    ]
)


def daily_figures(current: DataFrame) -> DataFrame:
    day = utc_day("arrived_at")
    t = F.col("time_at_berth")
    good = (t > 0) & ~F.isnan(t) & (t < F.lit(float("inf")))
    return current.groupBy("terminal_name", day.alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(good).alias("with_time"),
        F.avg(F.when(good, t)).alias("mean_time_at_berth"),
        F.max(F.when(good, t)).alias("max_time_at_berth"),
    )


def keep_daily_berth_time(spark: SparkSession, source: str, state: StreamState, max_files: int | None = None, continuous: str | None = None):
    """Per batch: merge into the current calls, then recompute only the (terminal, day) groups it touches.

    A correction touches both the group its call left and the group it joined,
    so both are recomputed. The calls of each group are kept in a per-day index
    bucketed by (terminal, day); a batch rewrites the index buckets of the groups
    it touches and recomputes those groups from them, so no batch rescans the
    whole current-calls table.
    """
    current = state.table("current")
    by_day = state.table("by_day")
    daily = state.table("daily")
    keys = ["terminal_name", "day"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_per_key(batch, CALL_KEY, CALL_ORDER)
        # the batch's calls as stored so far and as they will be: only their buckets are read
        before = rows_for(current, incoming, CALL_KEY, tables.CALL_RECORDS)
        after = incoming if before is None else latest_per_key(
            before.unionByName(incoming.select(*before.columns)), CALL_KEY, CALL_ORDER
        )
        entries = after.select(
            "terminal_name", utc_day("arrived_at").alias("day"), "call_id", "arrived_at", "time_at_berth"
        )
        groups = entries.select(*keys)
        if before is not None:
            groups = groups.unionByName(before.select("terminal_name", utc_day("arrived_at").alias("day")))
        groups = groups.distinct().cache()
        if by_day.manifest() is None:
            by_day.commit(entries)
        else:
            touched = _group_buckets(by_day, groups)
            kept = by_day.read_buckets(touched, BY_DAY).join(incoming.select(*CALL_KEY), CALL_KEY, "left_anti")
            by_day.commit_buckets(kept.unionByName(entries), touched)
        calls_of_groups = in_groups(by_day.read_buckets(_group_buckets(by_day, groups), BY_DAY), groups, keys)
        replace_groups(daily, groups, daily_figures(calls_of_groups), keys, DAILY)
        # Last, so that a batch repeated after a crash still sees which groups its calls left.
        upsert_latest(current, batch, CALL_KEY, CALL_ORDER)
        groups.unpersist()

    return run_stream(table_stream(spark, source, tables.CALL_RECORDS, max_files), apply, state.checkpoint, continuous)


def _group_buckets(by_day: VersionedTable, groups: DataFrame) -> list[int]:
    """Index buckets holding ``groups`` (at most the bucket count of small integers reach the driver)."""
    buckets = by_day.manifest()["buckets"]
    return sorted(r[0] for r in groups.select(by_day.bucket_of(buckets).alias("b")).distinct().collect())


def stream_berth_time_by_terminal_day(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "berth_time_by_terminal_day")
    keep_daily_berth_time(spark, tables.table_path(data_dir, "call_records"), state)
    return state.table("daily").read_or_empty(DAILY)


# ---------------------------------------------------------------- weather responses


def keep_flat_weather(spark: SparkSession, source: str, state: StreamState, max_files: int | None = None, continuous: str | None = None):
    """Flatten each batch of responses; usable rows and rejects go to their own tables, keyed by response."""
    flat, rejects = state.table("flat"), state.table("rejects")

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = weather_plan.classify_responses(batch).cache()
        upsert_latest(flat, weather_plan.usable(classified), ["response_id"], ["response_id"])
        upsert_latest(rejects, weather_plan.rejected(classified), ["response_id"], ["response_id"])
        classified.unpersist()

    return run_stream(table_stream(spark, source, tables.WEATHER_RESPONSES, max_files), apply, state.checkpoint, continuous)


def stream_flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "flatten_weather")
    keep_flat_weather(spark, tables.table_path(data_dir, "weather_responses"), state)
    out = state.table("flat").read()
    return out if out is not None else weather_plan.usable(weather_plan.classify_responses(spark.createDataFrame([], tables.WEATHER_RESPONSES)))


# ---------------------------------------------------------------- vessel pages


def keep_vessel_pages(
    spark: SparkSession,
    source: str,
    particulars: DataFrame,
    state: StreamState,
    max_files: int | None = None,
    continuous: str | None = None,
):
    """Extract each batch of pages into the cell and reject tables and merge them into the registry.

    The registry starts from the typed particulars; a page version replaces a
    vessel's entry only when it is newer, so arrival order does not matter.
    """
    cells, rejects, registry = state.table("cells"), state.table("rejects"), state.table("registry")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if registry.current_version() is None:
            typed = vessels_plan.type_particulars(latest_per_key(particulars, ["imo_number"], ["extracted_at"]))
            vessels_plan.merge_registry(registry, vessels_plan.registry_versions_from_particulars(typed))
        parsed = pages_plan.parse_pages(batch).cache()
        batch_cells = pages_plan.cells_of(parsed)
        upsert_latest(cells, batch_cells, ["page_id", "pos", "label"], ["page_id"])
        upsert_latest(rejects, pages_plan.rejects_of(parsed), ["page_id"], ["page_id"])
        versions = vessels_plan._page_versions_of(pages_plan.widen(batch_cells), batch.select("page_id", "fetched_at"))
        vessels_plan.merge_registry(registry, versions)
        parsed.unpersist()

    return run_stream(table_stream(spark, source, tables.VESSEL_PAGES, max_files), apply, state.checkpoint, continuous)


def stream_extract_vessel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "extract_vessel_pages")
    keep_vessel_pages(spark, tables.table_path(data_dir, "vessel_pages"), tables.vessel_particulars(spark, data_dir), state)
    return vessels_plan.registry_view(state.table("registry").read_or_empty(vessels_plan.REGISTRY))


# ---------------------------------------------------------------- scoring


SCORES = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("predicted_log_hours", T.DoubleType()),
        T.StructField("predicted_hours", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def keep_call_scores(
    spark: SparkSession,
    source: str,
    typed: DataFrame,
    model,
    book: DataFrame,
    state: StreamState,
    max_files: int | None = None,
    continuous: str | None = None,
):
    """Score the newest version of every call as it streams in.

    Per batch: merge into the current calls; the calls whose newest version came
    in this batch are cleaned, joined to the fixed vessel registry, coded and
    scored. Their old scores are replaced; a call whose newest version fails a
    rule loses its score, and that version goes to the quarantine table.
    """
    from berthwise.plans.evaluation import score_calls

    current, scores, quarantine = state.table("current"), state.table("scores"), state.table("quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # keys and versions are enough to find the changed calls, so no other column is moved for it
        incoming = latest_per_key(batch.select(*CALL_KEY, *CALL_ORDER), CALL_KEY, CALL_ORDER)
        upsert_latest(current, batch, CALL_KEY, CALL_ORDER)
        # calls whose newest version came in this batch, read from their buckets only
        changed = rows_for(current, incoming, CALL_KEY + CALL_ORDER, tables.CALL_RECORDS).cache()
        table = vessels_plan.modelling_table(calls_plan.clean_calls(changed), typed)
        scored = score_calls(table, model, book).join(changed.select("call_id", "recorded_at"), "call_id")
        scored = scored.cache()
        replace_groups(scores, changed.select("call_id"), scored, ["call_id"], SCORES)
        broken = calls_plan.quarantine_calls(changed).select("call_id", "recorded_at", "reason")
        unscored = (
            changed.join(scored.select("call_id"), "call_id", "left_anti")
            .join(broken.select("call_id"), "call_id", "left_anti")
            .select("call_id", "recorded_at", F.lit("no_complete_vessel_match_or_duration").alias("reason"))
        )
        upsert_latest(quarantine, broken.unionByName(unscored), ["call_id", "recorded_at"], ["recorded_at"])
        scored.unpersist()
        changed.unpersist()

    return run_stream(table_stream(spark, source, tables.CALL_RECORDS, max_files), apply, state.checkpoint, continuous)


def stream_score_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call records through cleaning, registry join and the saved linear model."""
    from berthwise.plans import linear
    from berthwise.plans.modelling import modelling_data

    md = modelling_data(spark, data_dir)
    path = linear.linear_model_path(spark, data_dir)
    linear.save_linear(spark, path, linear.fitted(md), md.book)
    model, book = linear.load_linear(spark, path)
    typed = vessels_plan.typed_particulars_from(spark, data_dir)
    state = stream_state(spark, data_dir, "score_port_calls")
    keep_call_scores(spark, tables.table_path(data_dir, "call_records"), typed, model, book, state)
    return state.table("scores").read_or_empty(SCORES)

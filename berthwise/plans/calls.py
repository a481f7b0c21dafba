"""Port-call jobs: the current-calls table, cleaning, quarantine and audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwise.operators.latest import latest_per_key
from berthwise.operators.store import VersionedTable, upsert_latest
from berthwise.session import data_fingerprint, state_path
from berthwise.sources import tables
from berthwise.sources.csv_files import read_checked_csv, write_csv

log = logging.getLogger(__name__)

CALL_KEY = ["call_id"]
CALL_ORDER = ["recorded_at"]

# The ten modelling columns of a port call, in the order the study selected them.
MODEL_CALL_COLUMNS = [
    "berth_name",
    "terminal_name",
    "time_at_berth",
    "time_at_port",
    "vessel_type_generic",
    "commercial_market",
    "voyage_distance_travelled",
    "voyage_speed_average",
    "imo",
    "voyage_origin_port",
]

# Cleaning rules in the order they are checked; the first broken one is the reason.
CLEANING_RULES = [
    ("missing_time_at_port", lambda: F.col("time_at_port").isNull()),
    ("missing_time_at_berth", lambda: F.col("time_at_berth").isNull()),
    ("missing_speed", lambda: F.col("voyage_speed_average").isNull()),
    ("placeholder_imo", lambda: F.col("imo").eqNullSafe(0)),
]


def current_calls(records: DataFrame) -> DataFrame:
    """Per call_id, the version with the greatest recorded_at (exact repeats collapse)."""
    return latest_per_key(records, CALL_KEY, CALL_ORDER)


def current_calls_from(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current calls of the stored feed, optionally with only ``columns`` besides key and version.

    Versions equal in call_id and recorded_at are copies, so selecting the newest
    version over fewer columns gives the same rows, and the scan reads only those
    columns instead of the whole feed (the free-text remarks included).
    """
    records = tables.call_records(spark, data_dir)
    if columns is not None:
        keep = [*CALL_KEY, *CALL_ORDER]
        records = records.select(*keep, *[c for c in columns if c not in keep])
    return current_calls(records)


def current_calls_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, state_path(spark, data_dir, "current_port_calls"), CALL_KEY)


def current_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw feed into the persistent current-calls table and return it.

    Re-running over the same feed, or the feed plus rows already applied, writes
    nothing new; a stopped run leaves no committed version, so a restart redoes it.
    """
    table = current_calls_table(spark, data_dir)
    return upsert_latest(table, tables.call_records(spark, data_dir), CALL_KEY, CALL_ORDER)


def keep_clean(calls: DataFrame) -> DataFrame:
    """Calls with both durations and the speed present, and not the placeholder vessel 0.

    A missing vessel id is kept: only the placeholder value is removed.
    """
    return calls.where(
        F.col("time_at_port").isNotNull()
        & F.col("time_at_berth").isNotNull()
        & F.col("voyage_speed_average").isNotNull()
        & ~F.col("imo").eqNullSafe(0)
    )


def clean_calls(calls: DataFrame) -> DataFrame:
    return keep_clean(calls).select("call_id", *MODEL_CALL_COLUMNS)


def clean_calls_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_calls(current_calls_from(spark, data_dir))


def cleaning_report(calls: DataFrame) -> DataFrame:
    """Null counts of the ten modelling columns and the count of placeholder ids, before cleaning."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in MODEL_CALL_COLUMNS]
    aggs.append(F.count_if(F.col("imo") == 0).alias("imo_placeholder"))
    wide = calls.agg(*aggs)
    names = MODEL_CALL_COLUMNS + ["imo_placeholder"]
    return wide.unpivot([], names, "measure", "rows")


def clean_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current calls, export them as a headed CSV folder and log the audit counts."""
    calls = current_calls_from(spark, data_dir)
    report = {r["measure"]: r["rows"] for r in cleaning_report(calls).collect()}
    log.info("before cleaning: %s", report)
    cleaned = clean_calls(calls)
    write_csv(cleaned, clean_calls_export(spark, data_dir))
    return cleaned


def quarantine_calls(calls: DataFrame) -> DataFrame:
    """Current calls that cleaning drops, each with the first rule it breaks."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(CLEANING_RULES):
        reason = F.when(broken(), F.lit(name)).otherwise(reason)
    return (
        calls.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "call_id",
            "imo",
            "berth_name",
            "time_at_berth",
            "time_at_port",
            "voyage_speed_average",
            "recorded_at",
            "reason",
        )
    )


def quarantine_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped calls beside the cleaned export and return them."""
    dropped = quarantine_calls(current_calls_from(spark, data_dir))
    dropped.write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "quarantine_port_calls"))
    return dropped


def vessel_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, placeholder and distinct vessel ids over every stored row, and the top vessel's share.

    The distinct count and the top share come from one grouped count per vessel,
    which Spark combines map-side, so a vessel holding a tenth of all rows costs
    no more than any other.
    """
    per_vessel = tables.call_records(spark, data_dir).groupBy("imo").count()
    real = F.col("imo").isNotNull() & (F.col("imo") != 0)
    return per_vessel.agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("imo").isNull(), F.col("count"))), F.lit(0)).alias("missing_imo"),
        F.coalesce(F.sum(F.when(F.col("imo") == 0, F.col("count"))), F.lit(0)).alias("placeholder_imo"),
        F.count_if(real).alias("distinct_imo"),
        F.max(F.when(real, F.col("count"))).alias("top_count"),
    ).select(
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        "missing_imo",
        "placeholder_imo",
        "distinct_imo",
        F.try_divide(F.col("top_count").cast("double"), F.col("rows")).alias("top_imo_share"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw feed (NaN counts as missing in double columns)."""
    records = tables.call_records(spark, data_dir)
    return _column_counts(records, nan_is_missing=True).select(
        "column_name", "position", "missing", (F.col("rows") - F.col("missing")).alias("present")
    )


def _column_counts(df: DataFrame, nan_is_missing: bool) -> DataFrame:
    """One scan: per column its position, type name, missing count and the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if nan_is_missing and f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString(), f"_m{i}") for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, data_type string, slot string",
    )
    long = wide.unpivot(["_rows"], [f"_m{i}" for i in range(len(df.schema.fields))], "slot", "missing")
    return F.broadcast(meta).join(long, "slot").select(
        "column_name", "position", "data_type", "missing", F.col("_rows").alias("rows")
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, position, Spark SQL type name and non-null count."""
    records = tables.call_records(spark, data_dir)
    return describe_table(records)


def describe_table(df: DataFrame) -> DataFrame:
    return _column_counts(df, nan_is_missing=False).select(
        "column_name",
        "position",
        "data_type",
        (F.col("rows") - F.col("missing")).alias("non_null"),
        "rows",
    )


def terminal_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current calls per terminal with the terminal sheet's facts (full outer match on the name)."""
    calls = current_calls_from(spark, data_dir, ["terminal_name", "berth_name", "time_at_berth"])
    per_terminal = calls.groupBy("terminal_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("berth_name").alias("berths_used"),
        # positive values only; NaN orders above every number in Spark, so it is excluded by name
        F.avg(
            F.when((F.col("time_at_berth") > 0) & ~F.isnan("time_at_berth"), F.col("time_at_berth"))
        ).alias("mean_time_at_berth"),
    )
    sheet = tables.terminal_sheet(spark, data_dir).select("terminal_name", "berth_count", "max_draft_m")
    return per_terminal.join(sheet, "terminal_name", "full").select(
        "terminal_name",
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("berths_used", F.lit(0)).cast("bigint").alias("berths_used"),
        "mean_time_at_berth",
        "berth_count",
        "max_draft_m",
    )


# declared types of the cleaned calls, in the order the export writes them
CLEAN_CALLS_SCHEMA = T.StructType([tables.CALL_RECORDS[c] for c in ["call_id", *MODEL_CALL_COLUMNS]])


def clean_calls_export(spark: SparkSession, data_dir: str) -> str:
    """Folder of the export made from the present content of ``data_dir``."""
    return state_path(spark, data_dir, "exports", data_fingerprint(spark, data_dir), "clean_port_calls")


def read_clean_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned-calls CSV export with the declared types; missing-value tokens become null."""
    return read_checked_csv(spark, path, CLEAN_CALLS_SCHEMA)


def load_port_calls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the cleaned-calls CSV export of ``data_dir`` (writing it first if it is missing)."""
    path = clean_calls_export(spark, data_dir)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        clean_port_calls(spark, data_dir)
    return read_clean_calls_csv(spark, path)


# What the calls jobs return, stated in SQL over the stored tables (used to test them).
CURRENT_PORT_CALLS_SQL = """
SELECT * EXCLUDE (version_rank)
FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY recorded_at DESC) AS version_rank
    FROM call_records
)
WHERE version_rank = 1
"""

CLEAN_PORT_CALLS_SQL = f"""
SELECT call_id, berth_name, terminal_name, time_at_berth, time_at_port, vessel_type_generic,
       commercial_market, voyage_distance_travelled, voyage_speed_average, imo, voyage_origin_port
FROM ({CURRENT_PORT_CALLS_SQL}) AS current_calls
WHERE time_at_port IS NOT NULL
  AND time_at_berth IS NOT NULL
  AND voyage_speed_average IS NOT NULL
  AND (imo IS NULL OR imo <> 0)
"""

VESSEL_ID_AUDIT_SQL = """
SELECT
    count(*) AS rows,
    count(*) FILTER (WHERE imo IS NULL) AS missing_imo,
    count(*) FILTER (WHERE imo = 0) AS placeholder_imo,
    count(DISTINCT imo) FILTER (WHERE imo <> 0) AS distinct_imo,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM call_records WHERE imo <> 0 GROUP BY imo)) / count(*)
        AS top_imo_share
FROM call_records
"""

TERMINAL_CALL_SUMMARY_SQL = f"""
WITH per_terminal AS (
    SELECT terminal_name,
           count(*) AS calls,
           count(DISTINCT berth_name) AS berths_used,
           avg(time_at_berth) FILTER (WHERE time_at_berth > 0 AND NOT isnan(time_at_berth)) AS mean_time_at_berth
    FROM ({CURRENT_PORT_CALLS_SQL}) AS current_calls
    GROUP BY terminal_name
)
SELECT coalesce(p.terminal_name, s.terminal_name) AS terminal_name,
       coalesce(p.calls, 0) AS calls,
       coalesce(p.berths_used, 0) AS berths_used,
       p.mean_time_at_berth,
       s.berth_count,
       s.max_draft_m
FROM per_terminal p
FULL OUTER JOIN terminal_sheet s ON p.terminal_name = s.terminal_name
"""

QUARANTINE_PORT_CALLS_SQL = f"""
SELECT * FROM (
    SELECT call_id, imo, berth_name, time_at_berth, time_at_port, voyage_speed_average, recorded_at,
           CASE WHEN time_at_port IS NULL THEN 'missing_time_at_port'
                WHEN time_at_berth IS NULL THEN 'missing_time_at_berth'
                WHEN voyage_speed_average IS NULL THEN 'missing_speed'
                WHEN imo = 0 THEN 'placeholder_imo'
           END AS reason
    FROM ({CURRENT_PORT_CALLS_SQL}) AS current_calls
)
WHERE reason IS NOT NULL
"""

NULL_COUNTS_SQL = """
WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE call_id IS NULL) AS call_id,
           count(*) FILTER (WHERE imo IS NULL) AS imo,
           count(*) FILTER (WHERE berth_name IS NULL) AS berth_name,
           count(*) FILTER (WHERE terminal_name IS NULL) AS terminal_name,
           count(*) FILTER (WHERE arrived_at IS NULL) AS arrived_at,
           count(*) FILTER (WHERE time_at_berth IS NULL OR isnan(time_at_berth)) AS time_at_berth,
           count(*) FILTER (WHERE time_at_port IS NULL OR isnan(time_at_port)) AS time_at_port,
           count(*) FILTER (WHERE vessel_type_generic IS NULL) AS vessel_type_generic,
           count(*) FILTER (WHERE commercial_market IS NULL) AS commercial_market,
           count(*) FILTER (WHERE voyage_distance_travelled IS NULL OR isnan(voyage_distance_travelled))
               AS voyage_distance_travelled,
           count(*) FILTER (WHERE voyage_speed_average IS NULL OR isnan(voyage_speed_average)) AS voyage_speed_average,
           count(*) FILTER (WHERE voyage_origin_port IS NULL) AS voyage_origin_port,
           count(*) FILTER (WHERE remarks IS NULL) AS remarks,
           count(*) FILTER (WHERE recorded_at IS NULL) AS recorded_at
    FROM call_records
),
long AS (
    UNPIVOT counts
    ON call_id, imo, berth_name, terminal_name, arrived_at, time_at_berth, time_at_port, vessel_type_generic,
       commercial_market, voyage_distance_travelled, voyage_speed_average, voyage_origin_port, remarks, recorded_at
    INTO NAME column_name VALUE missing
)
SELECT l.column_name, p.position, l.missing, l.total_rows - l.missing AS present
FROM long AS l
JOIN (VALUES ('call_id', 1), ('imo', 2), ('berth_name', 3), ('terminal_name', 4), ('arrived_at', 5),
             ('time_at_berth', 6), ('time_at_port', 7), ('vessel_type_generic', 8), ('commercial_market', 9),
             ('voyage_distance_travelled', 10), ('voyage_speed_average', 11), ('voyage_origin_port', 12),
             ('remarks', 13), ('recorded_at', 14)) AS p(column_name, position)
  ON l.column_name = p.column_name
"""

TABLE_INFO_SQL = """
WITH counts AS (
    SELECT count(*) AS rows,
           count(call_id) AS call_id, count(imo) AS imo, count(berth_name) AS berth_name,
           count(terminal_name) AS terminal_name, count(arrived_at) AS arrived_at,
           count(time_at_berth) AS time_at_berth, count(time_at_port) AS time_at_port,
           count(vessel_type_generic) AS vessel_type_generic, count(commercial_market) AS commercial_market,
           count(voyage_distance_travelled) AS voyage_distance_travelled,
           count(voyage_speed_average) AS voyage_speed_average, count(voyage_origin_port) AS voyage_origin_port,
           count(remarks) AS remarks, count(recorded_at) AS recorded_at
    FROM call_records
),
long AS (
    UNPIVOT counts
    ON call_id, imo, berth_name, terminal_name, arrived_at, time_at_berth, time_at_port, vessel_type_generic,
       commercial_market, voyage_distance_travelled, voyage_speed_average, voyage_origin_port, remarks, recorded_at
    INTO NAME column_name VALUE non_null
)
SELECT l.column_name,
       CAST(c.ordinal_position AS INTEGER) AS position,
       CASE c.data_type
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
       END AS data_type,
       l.non_null,
       l.rows
FROM long AS l
JOIN information_schema.columns AS c
  ON c.table_name = 'call_records' AND c.column_name = l.column_name
"""

"""Declared schemas and readers for the port's raw tables.

Every table is read with an explicit schema, so nothing is inferred at scale and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALL_RECORDS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("imo", T.LongType()),
        T.StructField("berth_name", T.StringType()),
        T.StructField("terminal_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("time_at_berth", T.DoubleType()),
        T.StructField("time_at_port", T.DoubleType()),
        T.StructField("vessel_type_generic", T.StringType()),
        T.StructField("commercial_market", T.StringType()),
        T.StructField("voyage_distance_travelled", T.DoubleType()),
        T.StructField("voyage_speed_average", T.DoubleType()),
        T.StructField("voyage_origin_port", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

VESSEL_PARTICULARS = T.StructType(
    [
        T.StructField("imo_number", T.LongType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("year_of_build", T.StringType()),
        T.StructField("gross_tonnage", T.StringType()),
        T.StructField("deadweight", T.StringType()),
        T.StructField("length", T.StringType()),
        T.StructField("breadth", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

VESSEL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("imo", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

VESSEL_IDS = T.StructType([T.StructField("imo", T.StringType())])

TERMINAL_SHEET = T.StructType(
    [
        T.StructField("terminal_name", T.StringType()),
        T.StructField("terminal_code", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("cargo_focus", T.StringType()),
        T.StructField("berth_count", T.IntegerType()),
        T.StructField("quay_length_m", T.DoubleType()),
        T.StructField("max_draft_m", T.DoubleType()),
        T.StructField("opened_year", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

TERMINAL_POSITIONS = T.StructType(
    [
        T.StructField("terminal_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "call_records": CALL_RECORDS,
    "vessel_particulars": VESSEL_PARTICULARS,
    "vessel_pages": VESSEL_PAGES,
    "weather_responses": WEATHER_RESPONSES,
    "vessel_ids": VESSEL_IDS,
    "terminal_sheet": TERMINAL_SHEET,
    "terminal_positions": TERMINAL_POSITIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the port's tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def vessel_particulars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vessel_particulars")


def vessel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vessel_pages")


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def vessel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vessel_ids")


def terminal_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terminal_sheet")


def terminal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terminal_positions")

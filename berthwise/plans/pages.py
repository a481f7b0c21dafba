"""Vessel page jobs: long attribute cells, rejects and the wide attribute table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwise.session import state_path
from berthwise.sources import tables
from berthwise.sources.ship_pages import parse_ship_info

PARSED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("imo", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# Labels of the ship information table that become columns, with their column names.
KNOWN_LABELS = [
    ("IMO number", "imo_number"),
    ("Vessel Name", "vessel_name"),
    ("Ship Type", "ship_type"),
    ("Flag", "flag"),
    ("Year of build", "year_of_build"),
    ("Gross tonnage", "gross_tonnage"),
    ("Deadweight", "deadweight"),
    ("Length", "length"),
    ("Breadth", "breadth"),
]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: dict[str, list] = {f.name: [] for f in PARSED.fields}
        for page_id, imo, status, html in zip(batch["page_id"], batch["imo"], batch["status"], batch["html"]):
            reason, cells = parse_ship_info(html)
            if reason is not None:
                cells = [(None, None, None)]
            for label, pos, value in cells:
                out["page_id"].append(page_id)
                out["imo"].append(imo)
                out["status"].append(status)
                out["reason"].append(reason)
                out["label"].append(label)
                out["pos"].append(pos)
                out["value"].append(value)
        frame = pd.DataFrame(out)
        frame["pos"] = frame["pos"].astype("Int32")
        frame["status"] = frame["status"].astype("Int32")
        yield frame


def parse_pages(stored: DataFrame) -> DataFrame:
    """Every stored page as parsed rows: cells of good pages, one reason row per rejected page.

    Pages that were not fetched (status other than 200, or no html) are decided in
    the JVM and never shipped to Python; the rest are parsed in Arrow batches.
    """
    fetched = (F.col("status") == 200) & F.col("html").isNotNull()
    parsed = stored.where(fetched).select("page_id", "imo", "status", "html").mapInPandas(_parse_batches, PARSED)
    not_fetched = stored.where(~fetched | F.col("status").isNull()).select(
        "page_id",
        "imo",
        "status",
        F.lit("not_fetched").alias("reason"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("value"),
    )
    return parsed.unionByName(not_fetched)


def cells_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("page_id", "imo", "label", "pos", "value")


def rejects_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("page_id", "imo", "status", "reason")


def extract_cells(stored: DataFrame) -> DataFrame:
    return cells_of(parse_pages(stored))


def widen(cells: DataFrame) -> DataFrame:
    """One row per (page, pos) with a text column per known label, null when the page lacks it."""
    return cells.groupBy("page_id", "pos").agg(
        F.first("imo").alias("imo"),
        *[F.max(F.when(F.col("label") == label, F.col("value"))).alias(name) for label, name in KNOWN_LABELS],
    )


def extract_vessel_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored pages once, write the long cells and the rejects beside them, return the cells."""
    parsed = parse_pages(tables.vessel_pages(spark, data_dir))
    out = state_path(spark, data_dir, "exports", "vessel_pages_parsed")
    parsed.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(PARSED).parquet(out)
    rejects_of(stored).write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "vessel_page_rejects"))
    cells = cells_of(stored)
    cells.write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "vessel_attribute_cells"))
    return cells


def vessel_extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects_of(parse_pages(tables.vessel_pages(spark, data_dir)))


def widen_vessel_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen(extract_cells(tables.vessel_pages(spark, data_dir)))

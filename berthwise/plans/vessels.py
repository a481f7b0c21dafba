"""Vessel jobs: typed particulars, the registry, fetch requests, coverage and the modelling join."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from berthwise.functions.text import (
    normalize_vessel_key,
    whole_key,
    normalized_key_text,
    parse_measure,
    parse_whole,
    strip_text,
)
from berthwise.operators.latest import latest_per_key
from berthwise.operators.sides import checked_side
from berthwise.operators.store import VersionedTable, upsert_latest
from berthwise.plans import calls as calls_plan
from berthwise.session import state_path
from berthwise.sources import tables
from berthwise.sources.csv_files import write_csv

log = logging.getLogger(__name__)

DEFAULT_URL_TEMPLATE = "https://registry.example/vessels/{imo}"

# The fifteen modelling columns after the join, in the study's order, behind call_id.
MODELLING_COLUMNS = [
    "berth_name",
    "terminal_name",
    "time_at_berth",
    "time_at_port",
    "vessel_type_generic",
    "commercial_market",
    "voyage_distance_travelled",
    "voyage_speed_average",
    "year_of_build",
    "voyage_origin_port",
    "flag",
    "gross_tonnage",
    "deadweight",
    "length",
    "breadth",
]

TYPED_PARTICULARS = T.StructType(
    [
        T.StructField("imo_number", T.LongType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("year_of_build", T.LongType()),
        T.StructField("gross_tonnage", T.DoubleType()),
        T.StructField("deadweight", T.DoubleType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("breadth", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)


def type_particulars(raw: DataFrame) -> DataFrame:
    """Scraped text to typed attributes: stripped names, numbers without separators or units."""
    return raw.select(
        "imo_number",
        strip_text("vessel_name").alias("vessel_name"),
        strip_text("flag").alias("flag"),
        parse_whole("year_of_build").alias("year_of_build"),
        parse_measure("gross_tonnage").alias("gross_tonnage"),
        parse_measure("deadweight").alias("deadweight"),
        parse_measure("length").alias("length"),
        parse_measure("breadth").alias("breadth"),
        "extracted_at",
    )


def typed_particulars_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per vessel, from its most recent scrape."""
    raw = tables.vessel_particulars(spark, data_dir)
    return type_particulars(latest_per_key(raw, ["imo_number"], ["extracted_at"]))


def typed_vessel_particulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed attribute table and return it."""
    typed = typed_particulars_from(spark, data_dir)
    typed.write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "typed_vessel_particulars"))
    return typed


def join_calls_to_vessels(clean: DataFrame, typed: DataFrame) -> DataFrame:
    """Inner join of cleaned calls to typed vessels on imo = imo_number; a null imo matches nothing.

    The vessel side holds one row per vessel and grows with the fleet, not with
    the calls, so the planner may broadcast it once its measured size is under
    the broadcast threshold; otherwise both sides are shuffled on the key, and
    adaptive execution splits the partitions of the few vessels that dominate.
    """
    return clean.join(typed, clean["imo"] == typed["imo_number"], "inner")


def modelling_table(clean: DataFrame, typed: DataFrame) -> DataFrame:
    joined = join_calls_to_vessels(clean, typed).select("call_id", *MODELLING_COLUMNS)
    # dropna would also drop rows whose numbers are NaN; those are values
    return joined.where(reduce(and_, (F.col(c).isNotNull() for c in joined.columns)))


def modelling_table_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_table(
        calls_plan.clean_calls_from(spark, data_dir), typed_particulars_from(spark, data_dir)
    )


def build_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, project and keep complete rows; export as CSV and log rows in, matched and complete."""
    clean = calls_plan.clean_calls_from(spark, data_dir)
    typed = typed_particulars_from(spark, data_dir)
    table = modelling_table(clean, typed)
    counts = (
        clean.join(typed, clean["imo"] == typed["imo_number"], "left")
        .agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(typed["imo_number"]).alias("rows_matched"),
            F.count_if(
                typed["imo_number"].isNotNull()
                & F.greatest(*[F.isnull(F.col(c)).cast("int") for c in MODELLING_COLUMNS]).eqNullSafe(0)
            ).alias("rows_complete"),
        )
        .first()
    )
    log.info(
        "rows in %s, matched %s, complete %s", counts["rows_in"], counts["rows_matched"], counts["rows_complete"]
    )
    export_modelling_table(spark, data_dir, table)
    return table


def join_calls_to_vessels_raw(spark: SparkSession, data_dir: str, match_nulls: bool = False) -> DataFrame:
    """Cleaned calls joined to every stored particulars row, both keys kept and repeats multiplied."""
    clean = calls_plan.clean_calls_from(spark, data_dir)
    raw = tables.vessel_particulars(spark, data_dir)
    cond = clean["imo"].eqNullSafe(raw["imo_number"]) if match_nulls else clean["imo"] == raw["imo_number"]
    return clean.join(raw, cond, "inner").select(
        clean["call_id"],
        clean["imo"],
        raw["imo_number"],
        clean["berth_name"],
        clean["time_at_berth"],
        raw["flag"],
        raw["gross_tonnage"],
        raw["extracted_at"],
    )


def normalized_ids(ids: DataFrame) -> DataFrame:
    """Listed ids with their vessel number (null when the text is not one to nine digits)."""
    return ids.select(F.col("imo").alias("raw"), normalize_vessel_key("imo").alias("number"))


def vessel_requests(ids: DataFrame, url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One fetch request per distinct vessel number, with how many listed rows name it."""
    prefix, _, suffix = url_template.partition("{imo}")
    counted = normalized_ids(ids).where(F.col("number").isNotNull()).groupBy("number").count()
    return counted.select(
        F.col("number").alias("imo"),
        F.concat(F.lit(prefix), F.col("number").cast("string"), F.lit(suffix)).alias("url"),
        F.col("count").alias("listed"),
    )


def rejected_ids(ids: DataFrame) -> DataFrame:
    """Listed ids that do not normalise to a vessel number, with their raw text."""
    return normalized_ids(ids).where(F.col("number").isNull()).select(F.col("raw").alias("imo"))


def build_vessel_requests(
    spark: SparkSession, data_dir: str, url_template: str = DEFAULT_URL_TEMPLATE
) -> DataFrame:
    ids = tables.vessel_ids(spark, data_dir)
    rejects = rejected_ids(ids)
    rejects.write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "vessel_request_rejects"))
    return vessel_requests(ids, url_template)


def count_listed_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised listed id, ranked by count with ties sharing the lowest rank.

    An id's rank is one plus the number of ids listed more often. It is computed
    on the table of distinct counts, which has at most about sqrt(2 * rows)
    entries because those counts sum to the row count, and joined back to the ids;
    no step orders the ids themselves in one task.
    """
    ids = tables.vessel_ids(spark, data_dir)
    keyed = ids.select(
        F.when(normalize_vessel_key("imo").isNotNull(), normalized_key_text("imo"))
        .otherwise(F.col("imo"))
        .alias("imo_text")
    )
    counted = keyed.groupBy("imo_text").agg(F.count(F.lit(1)).alias("listed"))
    levels = counted.groupBy("listed").agg(F.count(F.lit(1)).alias("_ids"))
    more_often = F.sum("_ids").over(Window.orderBy(F.desc("listed")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = levels.select("listed", (F.coalesce(more_often, F.lit(0)) + 1).cast("int").alias("rank"))
    return counted.join(checked_side(ranks), "listed").select("imo_text", "listed", "rank")


def vessel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per called vessel: current calls, and whether particulars and a fetched page exist."""
    calls = calls_plan.current_calls_from(spark, data_dir, ["imo"])
    per_vessel = (
        calls.where(F.col("imo").isNotNull() & (F.col("imo") != 0))
        .groupBy("imo")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    known = tables.vessel_particulars(spark, data_dir).select(F.col("imo_number").alias("imo")).distinct()
    pages = (
        tables.vessel_pages(spark, data_dir)
        .where(F.col("status") == 200)
        .select(normalized_key_text("imo").alias("key_text"))
        .distinct()
    )
    return (
        per_vessel.join(known.withColumn("has_particulars", F.lit(True)), "imo", "left")
        .join(
            pages.withColumn("has_page", F.lit(True)),
            F.col("imo").cast("string") == F.col("key_text"),
            "left",
        )
        .select(
            "imo",
            "calls",
            F.coalesce("has_particulars", F.lit(False)).alias("has_particulars"),
            F.coalesce("has_page", F.lit(False)).alias("has_page"),
        )
    )


def registry_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, state_path(spark, data_dir, "vessel_registry"), ["imo_number"])


REGISTRY = T.StructType(
    [
        T.StructField("imo_number", T.LongType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("year_of_build", T.LongType()),
        T.StructField("gross_tonnage", T.DoubleType()),
        T.StructField("deadweight", T.DoubleType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("breadth", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("page_id", T.LongType()),
    ]
)

# Version order of the registry: newer time first, then a page over the registry
# scrape at the same time, then the greater page_id.
REGISTRY_ORDER = ["updated_at", "source_rank", "page_id"]


def registry_versions_from_particulars(typed: DataFrame) -> DataFrame:
    return typed.select(
        "imo_number",
        "vessel_name",
        "flag",
        "year_of_build",
        "gross_tonnage",
        "deadweight",
        "length",
        "breadth",
        F.col("extracted_at").alias("updated_at"),
        F.lit("registry").alias("source"),
        F.lit(0).alias("source_rank"),
        F.lit(-1).cast("bigint").alias("page_id"),
    )


def _page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from berthwise.plans import pages as pages_plan

    stored = tables.vessel_pages(spark, data_dir)
    wide = pages_plan.widen(pages_plan.extract_cells(stored))
    return _page_versions_of(wide, stored)


def _page_versions_of(wide: DataFrame, stored: DataFrame) -> DataFrame:
    """Page versions with the page_id carried explicitly through typing."""
    first = wide.where(F.col("pos") == 0).join(stored.select("page_id", "fetched_at"), "page_id")
    keyed = first.select(
        "page_id",
        whole_key("imo").alias("imo_number"),
        strip_text("vessel_name").alias("vessel_name"),
        strip_text("flag").alias("flag"),
        parse_whole("year_of_build").alias("year_of_build"),
        parse_measure("gross_tonnage").alias("gross_tonnage"),
        parse_measure("deadweight").alias("deadweight"),
        parse_measure("length").alias("length"),
        parse_measure("breadth").alias("breadth"),
        F.col("fetched_at").alias("updated_at"),
    ).where(F.col("imo_number").isNotNull())
    return keyed.select(
        "imo_number",
        "vessel_name",
        "flag",
        "year_of_build",
        "gross_tonnage",
        "deadweight",
        "length",
        "breadth",
        "updated_at",
        F.lit("page").alias("source"),
        F.lit(1).alias("source_rank"),
        "page_id",
    )


def merge_registry(table: VersionedTable, versions: DataFrame) -> DataFrame:
    """Upsert vessel versions into the registry: newest time wins, a page beats a scrape on ties."""
    return upsert_latest(table, versions, ["imo_number"], REGISTRY_ORDER)


def registry_view(registry: DataFrame) -> DataFrame:
    return registry.select(
        "imo_number",
        "vessel_name",
        "flag",
        "year_of_build",
        "gross_tonnage",
        "deadweight",
        "length",
        "breadth",
        "updated_at",
        "source",
    )


def merge_vessel_particulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry scrape and the newly fetched pages into the persistent registry."""
    table = registry_table(spark, data_dir)
    base = registry_versions_from_particulars(typed_particulars_from(spark, data_dir))
    versions = base.unionByName(_page_versions(spark, data_dir))
    return registry_view(merge_registry(table, versions))


def export_modelling_table(spark: SparkSession, data_dir: str, table: DataFrame) -> str:
    out = state_path(spark, data_dir, "exports", "modelling_table")
    write_csv(table, out)
    return out


# ---------------------------------------------------------------- SQL statements of the joins above

JOIN_CALLS_TO_VESSELS_RAW_SQL = (
    """
SELECT c.call_id, c.imo, v.imo_number, c.berth_name, c.time_at_berth, v.flag, v.gross_tonnage, v.extracted_at
FROM ("""
    + calls_plan.CLEAN_PORT_CALLS_SQL
    + """) AS c
JOIN vessel_particulars AS v ON c.imo = v.imo_number
"""
)

# The Unicode White_Space characters, which the key normalisation strips from both ends:
# tab to carriage return, space, next line, no-break space, ogham space mark, en quad to
# hair space, line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

VESSEL_COVERAGE_SQL = (
    """
WITH current_calls AS ("""
    + calls_plan.CURRENT_PORT_CALLS_SQL
    + """),
per_vessel AS (
    SELECT imo, count(*) AS calls
    FROM current_calls
    WHERE imo IS NOT NULL AND imo <> 0
    GROUP BY imo
),
page_keys AS (
    SELECT DISTINCT regexp_replace(
               regexp_replace(imo, '^"""
    + UNICODE_SPACE_CLASS
    + "+|"
    + UNICODE_SPACE_CLASS
    + """+$', '', 'g'),
               '\\.0$', '') AS key_text
    FROM vessel_pages
    WHERE status = 200
)
SELECT p.imo,
       p.calls,
       EXISTS (SELECT 1 FROM vessel_particulars AS v WHERE v.imo_number = p.imo) AS has_particulars,
       EXISTS (SELECT 1 FROM page_keys AS k WHERE k.key_text = CAST(p.imo AS VARCHAR)) AS has_page
FROM per_vessel AS p
"""
)

# listed ids with their key text: edge whitespace and one trailing '.0' removed, and
# whether that text is a vessel number (one to nine digits)
_NORMALISED_IDS_SQL = (
    """
SELECT imo AS raw, key_text, regexp_full_match(key_text, '[0-9]{1,9}') AS is_number
FROM (
    SELECT imo,
           regexp_replace(
               regexp_replace(imo, '^"""
    + UNICODE_SPACE_CLASS
    + "+|"
    + UNICODE_SPACE_CLASS
    + """+$', '', 'g'),
               '\\.0$', '') AS key_text
    FROM vessel_ids
)
"""
)

COUNT_LISTED_VESSELS_SQL = (
    """
WITH keyed AS (
    SELECT CASE WHEN is_number THEN key_text ELSE raw END AS imo_text
    FROM ("""
    + _NORMALISED_IDS_SQL
    + """)
),
counted AS (
    SELECT imo_text, count(*) AS listed FROM keyed GROUP BY imo_text
)
SELECT imo_text, listed, CAST(rank() OVER (ORDER BY listed DESC) AS INTEGER) AS rank
FROM counted
"""
)

BUILD_VESSEL_REQUESTS_SQL = (
    """
WITH numbers AS (
    SELECT CAST(key_text AS BIGINT) AS imo
    FROM ("""
    + _NORMALISED_IDS_SQL
    + """)
    WHERE is_number
)
SELECT imo, replace('"""
    + DEFAULT_URL_TEMPLATE
    + """', '{imo}', CAST(imo AS VARCHAR)) AS url, count(*) AS listed
FROM numbers
GROUP BY imo
"""
)


def _strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')"


def _measure_sql(column: str) -> str:
    # strip, drop ',' separators, then a trailing unit 't' or 'm' written after whitespace
    text = f"regexp_replace(regexp_replace({_strip_sql(column)}, ',', '', 'g'), '{UNICODE_SPACE_CLASS}+[tm]$', '')"
    decimal = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{decimal}') THEN TRY_CAST({text} AS DOUBLE) END"


def _whole_sql(column: str) -> str:
    d = _measure_sql(column)
    return f"CASE WHEN ({d}) = floor({d}) AND abs({d}) < 9.0e18 THEN CAST({d} AS BIGINT) END"


TYPED_VESSEL_PARTICULARS_SQL = f"""
SELECT imo_number,
       {_strip_sql("vessel_name")} AS vessel_name,
       {_strip_sql("flag")} AS flag,
       {_whole_sql("year_of_build")} AS year_of_build,
       {_measure_sql("gross_tonnage")} AS gross_tonnage,
       {_measure_sql("deadweight")} AS deadweight,
       {_measure_sql("length")} AS length,
       {_measure_sql("breadth")} AS breadth,
       extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY imo_number ORDER BY extracted_at DESC) AS version_rank
    FROM vessel_particulars
)
WHERE version_rank = 1
"""

_VESSEL_SIDE = {"year_of_build", "flag", "gross_tonnage", "deadweight", "length", "breadth"}

BUILD_MODELLING_TABLE_SQL = (
    "\nSELECT c.call_id,\n       "
    + ",\n       ".join(("t." if c in _VESSEL_SIDE else "c.") + c for c in MODELLING_COLUMNS)
    + "\nFROM ("
    + calls_plan.CLEAN_PORT_CALLS_SQL
    + ") AS c\nJOIN ("
    + TYPED_VESSEL_PARTICULARS_SQL
    + ") AS t ON c.imo = t.imo_number\nWHERE c.call_id IS NOT NULL\n  AND "
    + "\n  AND ".join(("t." if c in _VESSEL_SIDE else "c.") + c + " IS NOT NULL" for c in MODELLING_COLUMNS)
    + "\n"
)

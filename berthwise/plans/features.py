"""Modelling frame: category codes, log durations, seeded split and folds, scaling."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berthwise.operators.ordering import hash_positions, kth_smallest, smallest_k_threshold, uniform_hash
from berthwise.plans import vessels as vessels_plan
from berthwise.session import state_path

CATEGORICAL = [
    "berth_name",
    "terminal_name",
    "vessel_type_generic",
    "commercial_market",
    "voyage_origin_port",
    "flag",
]
TARGET = "log_time_at_berth"
# The fourteen features, in the modelling table's column order.
FEATURES = [
    "berth_name",
    "terminal_name",
    "log_time_at_port",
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
FEATURE_FRAME_COLUMNS = [
    "call_id",
    "berth_name",
    "terminal_name",
    TARGET,
    "log_time_at_port",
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

SPLIT_SEED = 42
FOLD_SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
# A codebook up to this many rows is inlined into the plan as map literals; up to
# the second bound it is broadcast; above it, it is joined by shuffle.
INLINE_CODEBOOK_ROWS = 20_000
BROADCAST_CODEBOOK_ROWS = 2_000_000


def codebook(table: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """(column_name, value, code): each column's distinct values in binary order get 0, 1, 2...

    Values are made distinct per column first (a map-side combined aggregate), and
    the numbering window is partitioned by column, over distinct values only.
    """
    long = table.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.*")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("bigint"))


def apply_codebook(table: DataFrame, book: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Replace each categorical column by its code; a value missing from the book gets d.

    The book is small for these columns (a few hundred names) and is broadcast
    only after its row count is checked.
    """
    book = book.persist(StorageLevel.MEMORY_AND_DISK)
    rows = book.count()
    if rows <= INLINE_CODEBOOK_ROWS:
        # small enough to travel with the plan: one map literal per column, no join at all
        entries: dict[str, dict[str, int]] = {c: {} for c in columns}
        for r in book.collect():
            entries.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
        out = table
        for c in columns:
            codes = entries.get(c, {})
            if codes:
                lookup = F.create_map(*[x for kv in codes.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
                code = F.coalesce(lookup[F.col(c)], F.lit(len(codes)))
            else:
                code = F.lit(0)
            out = out.withColumn(c, code.cast("bigint"))
        return out
    sizes = {r["column_name"]: int(r["d"]) for r in book.groupBy("column_name").agg(F.count(F.lit(1)).alias("d")).collect()}
    out = table
    for c in columns:
        side = (
            book.where(F.col("column_name") == c)
            .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        )
        if rows <= BROADCAST_CODEBOOK_ROWS:
            side = F.broadcast(side)
        out = (
            out.join(side, out[c] == side[f"_v_{c}"], "left")
            .withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(sizes.get(c, 0))).cast("bigint"))
            .drop(f"_v_{c}", f"_code_{c}")
        )
    return out


def features_from_table(table: DataFrame, book: DataFrame | None = None) -> DataFrame:
    """Codes, natural logs of both durations, then only rows whose logs are finite."""
    if book is None:
        book = codebook(table)
    coded = apply_codebook(table, book)
    logged = coded.withColumn(TARGET, F.ln("time_at_berth")).withColumn("log_time_at_port", F.ln("time_at_port"))
    finite = logged.where(
        (F.col("time_at_berth") > 0)
        & (F.col("time_at_port") > 0)
        & (F.abs(F.col(TARGET)) < F.lit(float("inf")))
        & (F.abs(F.col("log_time_at_port")) < F.lit(float("inf")))
    )
    return finite.select(*FEATURE_FRAME_COLUMNS)


def model_features_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric modelling frame, persisted for the model jobs that read it repeatedly."""
    from berthwise.plans.modelling import modelling_data

    return modelling_data(spark, data_dir).frame


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_features_from(spark, data_dir)


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codebook of the modelling table, stored so new rows are coded the same way."""
    from berthwise.plans.modelling import modelling_data

    book = modelling_data(spark, data_dir).book
    out = state_path(spark, data_dir, "models", "codebook")
    book.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def assign_split(frame: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """(call_id, split): exactly ceil(test_share * n) rows are 'test', chosen by a seeded hash of call_id."""
    ids = frame.select("call_id").withColumn("_u", uniform_hash(seed, "split", "call_id"))
    n, _ = kth_smallest(ids, "_u", "call_id", 0)
    k = math.ceil(test_share * n - 1e-9)
    cut = smallest_k_threshold(ids, "_u", "call_id", k)
    if cut is None:
        is_test = F.lit(False)
    else:
        u_cut, id_cut = cut
        is_test = (F.col("_u") < F.lit(u_cut)) | ((F.col("_u") == F.lit(u_cut)) & (F.col("call_id") <= F.lit(id_cut)))
    return ids.select("call_id", F.when(is_test, "test").otherwise("train").alias("split"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    from berthwise.plans.modelling import modelling_data

    md = modelling_data(spark, data_dir)
    return md.split if seed == SPLIT_SEED else assign_split(md.frame, seed)


def assign_folds(train_ids: DataFrame, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """(call_id, fold): position in a seeded hash order modulo k, so the first n mod k folds get one extra row."""
    ids = train_ids.select("call_id").withColumn("_u", uniform_hash(seed, "fold", "call_id"))
    placed = hash_positions(ids, "_u", "call_id")
    return placed.select("call_id", (F.col("position") % k).cast("int").alias("fold"))


def folds_from(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    from berthwise.plans.modelling import modelling_data

    md = modelling_data(spark, data_dir)
    if k == FOLDS and seed == FOLD_SEED:
        return md.folds
    return assign_folds(md.split.where(F.col("split") == "train"), k, seed)


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds_from(spark, data_dir)


def scaling_stats(frame: DataFrame, split: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when 0) of each column over the 'train' rows."""
    train = frame.join(split.where(F.col("split") == "train"), "call_id")
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    stats = {}
    for c in columns:
        s = row[f"s_{c}"]
        stats[c] = (row[f"m_{c}"], 1.0 if (s is None or s == 0) else s)
    return stats


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (call_id, feature, z, mean, deviation) for every row, with training-row statistics."""
    frame = model_features_from(spark, data_dir)
    split = train_test_split(spark, data_dir)
    stats = scaling_stats(frame, split, FEATURES)
    pairs = [
        F.struct(
            F.lit(c).alias("feature"),
            ((F.col(c) - F.lit(m)) / F.lit(s)).alias("z"),
            F.lit(m).alias("mean"),
            F.lit(s).alias("deviation"),
        )
        for c, (m, s) in stats.items()
    ]
    long = frame.select("call_id", F.explode(F.array(*pairs)).alias("p")).select("call_id", "p.*")
    spark_stats = spark.createDataFrame([(c, m, s) for c, (m, s) in stats.items()], "feature string, mean double, deviation double")
    spark_stats.write.mode("overwrite").parquet(state_path(spark, data_dir, "models", "feature_scaler"))
    return long


def standardize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = model_features_from(spark, data_dir)
    split = train_test_split(spark, data_dir)
    (m, s) = scaling_stats(frame, split, [TARGET])[TARGET]
    spark.createDataFrame([(TARGET, m, s)], "column_name string, mean double, deviation double").write.mode(
        "overwrite"
    ).parquet(state_path(spark, data_dir, "models", "target_scaler"))
    return frame.select(
        "call_id",
        ((F.col(TARGET) - F.lit(m)) / F.lit(s)).alias("z"),
        F.lit(m).alias("mean"),
        F.lit(s).alias("deviation"),
    )


LABEL_ENCODE_CATEGORIES_SQL = (
    "\nWITH modelling AS ("
    + vessels_plan.BUILD_MODELLING_TABLE_SQL
    + "),\nvalues_per_column AS (\n    "
    + "\n    UNION\n    ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM modelling" for c in CATEGORICAL)
    + """
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS BIGINT) AS code
FROM values_per_column
"""
)


# codes from the whole modelling table, natural logs of both durations, rows with a
# non-positive duration dropped
MODEL_FEATURES_SQL = (
    "\nWITH modelling AS ("
    + vessels_plan.BUILD_MODELLING_TABLE_SQL
    + "),\nbook AS ("
    + LABEL_ENCODE_CATEGORIES_SQL
    + """)
SELECT m.call_id,
       berth.code AS berth_name,
       terminal.code AS terminal_name,
       ln(m.time_at_berth) AS log_time_at_berth,
       ln(m.time_at_port) AS log_time_at_port,
       vessel_type.code AS vessel_type_generic,
       market.code AS commercial_market,
       m.voyage_distance_travelled,
       m.voyage_speed_average,
       m.year_of_build,
       origin.code AS voyage_origin_port,
       flag.code AS flag,
       m.gross_tonnage,
       m.deadweight,
       m.length,
       m.breadth
FROM modelling AS m
JOIN book AS berth ON berth.column_name = 'berth_name' AND berth.value = m.berth_name
JOIN book AS terminal ON terminal.column_name = 'terminal_name' AND terminal.value = m.terminal_name
JOIN book AS vessel_type ON vessel_type.column_name = 'vessel_type_generic' AND vessel_type.value = m.vessel_type_generic
JOIN book AS market ON market.column_name = 'commercial_market' AND market.value = m.commercial_market
JOIN book AS origin ON origin.column_name = 'voyage_origin_port' AND origin.value = m.voyage_origin_port
JOIN book AS flag ON flag.column_name = 'flag' AND flag.value = m.flag
WHERE m.time_at_berth > 0 AND m.time_at_port > 0
"""
)

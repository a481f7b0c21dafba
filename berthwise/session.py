"""Session helpers: where jobs keep their persistent tables, models and checkpoints.

Persistent state lives under the shared folder the cluster names in
``spark.checkpoint.dir``. When a session has none (a notebook, a test), the
warehouse folder is used instead, and the session's checkpoint folder is set
beside it so that ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "berthwise"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key, None) or None
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Base folder for everything this library stores between jobs."""
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        base = warehouse.rstrip("/") + "/berthwise-state"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/") + "/" + _SUBFOLDER


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so state of different inputs never mixes."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    leaf = re.sub(r"[^A-Za-z0-9_.-]", "_", norm.rsplit("/", 1)[-1]) or "data"
    return f"{leaf}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def data_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Short name for the present content of an input folder; it changes when a table's files do.

    Taken from each table's name, time of change, size and number of files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = []
    for entry in fs.listStatus(path):
        total = fs.getContentSummary(entry.getPath())
        seen.append((entry.getPath().getName(), entry.getModificationTime(), total.getLength(), total.getFileCount()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def state_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one persistent table, model or checkpoint that belongs to ``data_dir``."""
    return "/".join([shared_root(spark), dataset_tag(data_dir), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used between iterations of long loops so a lost executor recomputes from the
    stored result instead of replaying every earlier round.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

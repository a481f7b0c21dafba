"""Current calls, cleaning, quarantine and feed audits against pandas brute force."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from berthwise.plans import calls


def _records(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "call_records.parquet"))


def _latest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(["call_id", "recorded_at"]).groupby("call_id", as_index=False).tail(1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_current_port_calls_keeps_latest_version(spark, request, which):
    folder = request.getfixturevalue(which)
    got = calls.current_port_calls(spark, folder).toPandas().sort_values("call_id").reset_index(drop=True)
    want = _latest(_records(folder)).sort_values("call_id").reset_index(drop=True)
    assert got["call_id"].is_unique
    assert list(got["call_id"]) == list(want["call_id"])
    assert (got["recorded_at"].values == want["recorded_at"].values).all()
    pd.testing.assert_series_equal(got["time_at_berth"], want["time_at_berth"], check_names=False, check_dtype=False)


def test_current_port_calls_rerun_writes_no_new_version(spark, odd_dir):
    calls.current_port_calls(spark, odd_dir)
    table = calls.current_calls_table(spark, odd_dir)
    before = table.current_version()
    calls.current_port_calls(spark, odd_dir)
    assert table.current_version() == before


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_and_quarantine_partition_current_calls(spark, request, which):
    folder = request.getfixturevalue(which)
    current = _latest(_records(folder))
    keep = (
        current["time_at_port"].notna()
        & current["time_at_berth"].notna()
        & current["voyage_speed_average"].notna()
        & ~(current["imo"] == 0)
    )
    cleaned = calls.clean_port_calls(spark, folder).toPandas()
    dropped = calls.quarantine_port_calls(spark, folder).toPandas()
    assert sorted(cleaned["call_id"]) == sorted(current.loc[keep, "call_id"])
    assert sorted(dropped["call_id"]) == sorted(current.loc[~keep, "call_id"])
    assert len(cleaned.columns) == 11
    assert dropped["reason"].notna().all()


def test_null_counts_match_pandas(spark, odd_dir):
    got = {r["column_name"]: r["missing"] for r in calls.null_counts(spark, odd_dir).collect()}
    raw = _records(odd_dir)
    for column in raw.columns:
        assert got[column] == int(raw[column].isna().sum()), column


def test_vessel_id_audit_counts(spark, odd_dir):
    row = calls.vessel_id_audit(spark, odd_dir).first()
    raw = _records(odd_dir)
    assert row["rows"] == len(raw)
    assert row["missing_imo"] == int(raw["imo"].isna().sum())
    assert row["placeholder_imo"] == int((raw["imo"] == 0).sum())
    real = raw["imo"].dropna()
    real = real[real != 0]
    assert row["distinct_imo"] == int(real.nunique())
    assert row["top_imo_share"] == pytest.approx(real.value_counts().max() / len(raw))

"""Vessel registry, stored pages and weather responses."""

from __future__ import annotations

import os

import pandas as pd

from berthwise.functions.text import whole_key
from berthwise.plans import pages, vessels
from berthwise.sources.ship_pages import parse_ship_info


def test_typed_particulars_one_row_per_vessel(spark, odd_dir):
    typed = vessels.typed_vessel_particulars(spark, odd_dir).toPandas()
    raw = pd.read_parquet(os.path.join(odd_dir, "vessel_particulars.parquet"))
    assert typed["imo_number"].is_unique
    assert set(typed["imo_number"]) == set(raw["imo_number"])
    latest = raw.sort_values("extracted_at").groupby("imo_number").tail(1).set_index("imo_number")
    got = typed.set_index("imo_number")
    assert (got.loc[latest.index, "extracted_at"].values == latest["extracted_at"].values).all()


def test_modelling_table_is_complete_and_joined(spark, small_dir):
    table = vessels.build_modelling_table(spark, small_dir).toPandas()
    assert len(table.columns) == 16
    assert table.notna().all().all()
    assert table["call_id"].is_unique


def test_vessel_requests_one_per_distinct_vessel(spark, odd_dir):
    got = vessels.build_vessel_requests(spark, odd_dir).toPandas()
    assert got["imo"].is_unique


def test_page_cells_and_rejects_cover_every_stored_page(spark, odd_dir):
    stored = pd.read_parquet(os.path.join(odd_dir, "vessel_pages.parquet"))
    cells = pages.extract_vessel_attributes(spark, odd_dir).toPandas()
    rejects = pages.vessel_extraction_rejects(spark, odd_dir).toPandas()
    with_cells = set(cells["page_id"])
    rejected = set(rejects["page_id"])
    assert not (with_cells & rejected)
    assert with_cells | rejected <= set(stored["page_id"])
    assert rejects["reason"].notna().all()


def test_a_broken_declaration_does_not_stop_a_page():
    table = "<tr><th>Flag</th><td>Malta</td></tr>"
    page = f"""<![foo]><![ >{table}<div class="ship-info-container" style="position: relative;">
        <table class="table ship-info" style="min-height: 710px;"><![foo]>{table}</table></div>"""
    assert parse_ship_info(page) == (None, [("Flag", 0, "Malta")])
    assert parse_ship_info("<![foo") == ("no_container", [])


def test_keys_of_any_length_and_missing_numbers(spark):
    keys = spark.createDataFrame([("9123456",), (" 1234567890.0",), ("99999999999999999999",), ("12a",), (None,)], "k string")
    assert [r[0] for r in keys.select(whole_key("k")).collect()] == [9123456, 1234567890, None, None, None]


def test_listed_vessel_ranks_share_the_lowest_rank(spark, odd_dir):
    got = vessels.count_listed_vessels(spark, odd_dir).toPandas()
    raw = pd.read_parquet(os.path.join(odd_dir, "vessel_ids.parquet"))
    assert int(got["listed"].sum()) == len(raw)
    assert got["imo_text"].is_unique
    want = got["listed"].rank(method="min", ascending=False).astype(int)
    assert got["rank"].tolist() == want.tolist()


def test_vessel_coverage_matches_pandas(spark, odd_dir):
    got = vessels.vessel_coverage(spark, odd_dir).toPandas().set_index("imo")
    calls = pd.read_parquet(os.path.join(odd_dir, "call_records.parquet"))
    cur = calls.sort_values("recorded_at").drop_duplicates("call_id", keep="last")
    cur = cur[cur["imo"].notna() & (cur["imo"] != 0)]
    per = cur.groupby("imo").size()
    particulars = set(pd.read_parquet(os.path.join(odd_dir, "vessel_particulars.parquet"))["imo_number"].dropna())
    pages_raw = pd.read_parquet(os.path.join(odd_dir, "vessel_pages.parquet"))
    keys = pages_raw.loc[pages_raw["status"] == 200, "imo"].astype(str).str.strip().str.replace(r"\.0$", "", regex=True)
    assert sorted(got.index) == sorted(int(i) for i in per.index)
    for imo, n in per.items():
        row = got.loc[int(imo)]
        assert row["calls"] == n
        assert bool(row["has_particulars"]) == (int(imo) in particulars)
        assert bool(row["has_page"]) == (str(int(imo)) in set(keys))

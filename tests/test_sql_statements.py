"""Jobs whose result SQL can state, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from berthwise.plans import features, vessels


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    # clock hours are those of UTC, the session time zone of the tests
    con.execute("SET TimeZone = 'UTC'")
    for name in ("call_records", "terminal_sheet", "vessel_particulars", "vessel_pages", "vessel_ids", "weather_responses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.execute(sql).df()


def _same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    if keys:
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(b) or pd.api.types.is_float_dtype(a):
            np.testing.assert_allclose(a.astype(float), b.astype(float), rtol=1e-9, equal_nan=True, err_msg=c)
        elif pd.api.types.is_datetime64_any_dtype(b):
            a, b = (pd.to_datetime(x).values.astype("datetime64[us]") for x in (a, b))
            np.testing.assert_array_equal(a, b, err_msg=c)
        else:
            assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], c


@pytest.mark.parametrize(
    "job,sql,keys",
    [
        (vessels.count_listed_vessels, vessels.COUNT_LISTED_VESSELS_SQL, ["imo_text"]),
        (vessels.build_vessel_requests, vessels.BUILD_VESSEL_REQUESTS_SQL, ["imo"]),
    ],
    ids=["count_listed_vessels", "build_vessel_requests"],
)
def test_id_statements_on_odd_ids(spark, scratch, job, sql, keys):
    # made-up listed ids: Unicode edge spaces, float leftovers, leading zeros, too many digits, text and nulls
    ids = [
        "\u00a01000021\u3000",
        "\t9502714.0\n",
        "9502714",
        "0009502714",
        "00042",
        " 42 ",
        "12.0.0",
        "abc",
        None,
        None,
        "1234567890",
        "1000241.0",
        " 1000241 ",
    ]
    pd.DataFrame({"imo": pd.Series(ids, dtype="object")}).to_parquet(os.path.join(scratch, "vessel_ids.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW vessel_ids AS SELECT * FROM read_parquet('{os.path.join(scratch, 'vessel_ids.parquet')}')")
    _same(job(spark, scratch).toPandas(), con.execute(sql).df(), keys)


def test_typed_particulars_statement_on_odd_text(spark, scratch):
    # made-up scraped particulars: units after no-break spaces, separators, dashes, exponents and fractions
    measures = ["12,345\u00a0t", "-", "", "\u00a0199.5\u00a0m", "1.5e3", "abc", "12 tons", "7m", ".5", None, "+3.", "1,2,3"]
    years = ["2001", "2001.0", "2001.5", " 1999 ", "-", None, "19 99", "2e3", "abc", "", "1800", "0"]
    n = len(measures)
    frame = pd.DataFrame(
        {
            "imo_number": pd.Series([1, 1] + list(range(2, n)), dtype="int64"),
            "vessel_name": ["\u00a0Name\u3000", "Old", *[f"\tShip {i}" for i in range(2, n)]],
            "flag": ["PANAMA", "Panama", *[" Malta " for _ in range(2, n)]],
            "year_of_build": years,
            "gross_tonnage": measures,
            "deadweight": list(reversed(measures)),
            "length": measures,
            "breadth": years,
            "extracted_at": pd.to_datetime(["2024-02-01", "2024-01-01", *["2024-03-01"] * (n - 2)], utc=True),
        }
    )
    frame.to_parquet(os.path.join(scratch, "vessel_particulars.parquet"), coerce_timestamps="us")
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW vessel_particulars AS SELECT * FROM read_parquet('{os.path.join(scratch, 'vessel_particulars.parquet')}')"
    )
    got = vessels.typed_vessel_particulars(spark, scratch).toPandas()
    _same(got, con.execute(vessels.TYPED_VESSEL_PARTICULARS_SQL).df(), ["imo_number"])
    assert len(got) == n - 1

"""Fingerprints, the leaderboard's ranking, and CSV round trips."""

from __future__ import annotations

import os

from berthwise.plans import calls


def test_cleaned_calls_export_reads_back_exactly(spark, odd_dir):
    got = calls.load_port_calls_csv(spark, odd_dir)
    want = calls.clean_calls_from(spark, odd_dir)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

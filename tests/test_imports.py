"""CSV import and corrected exit dates."""

import csv
import datetime as dt

import pandas as pd
import pytest
from effectual.sources.csv_units import read_csv_units


def test_csv_keeps_text_and_sets_misfits_aside(spark, tmp_path):
    # Made-up records.
    good = [["1", " a, \"b\"\r\nc ", "1.50"], ["2", "NA", ""], ["3", "", "1e-3"], ["", "null", "0.1"]]
    bad = [["x", "t", "1"], ["4", "t", "unknown"], ["5.5", "t", "1"], ["99999999999999999999", "t", "1"], ["6", "too few"]]
    for i, part in enumerate((good[:2] + bad[:2], good[2:] + bad[2:])):
        with open(tmp_path / f"{i}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([["k", "s", "v"], *part])
    found, rejected = read_csv_units(spark, str(tmp_path), "k bigint, s string, v double")
    assert {tuple(r) for r in found.collect()} == {
        (1, " a, \"b\"\r\nc ", 1.5), (2, "NA", None), (3, None, 0.001), (None, "null", 0.1)}
    assert rejected.count() == len(bad)

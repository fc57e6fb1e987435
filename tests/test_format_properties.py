"""Number formats give the texts that the desk's reports show: tier edges, ties and negatives, worked out by hand."""

from __future__ import annotations

import random

import pytest

from deskflow.functions import formats as FM

CASES = {
    "format_quantity": {
        7_096_000.0: "7.10M", 12_340_000.0: "12.3M", 250_000_000.0: "250M", 1_000_000.0: "1.00M", 999_999.0: "1000K",
        12_250.0: "12.2K", 12_350.0: "12.3K", 1_000.0: "1.00K", 999.6: "1000", 100.0: "100", 10.25: "10.2", 9.999: "10.00",
        0.125: "0.12", 0.375: "0.38", 0.0: "0.00", -2_500.0: "-2500.00"},
    "format_alert_quantity": {
        7_096_000.0: "7.1M", 1_250_000.0: "1.2M", 1_000_000.0: "1.0M", 999_999.0: "1000K", 2_500.0: "2K", 3_500.0: "4K",
        999.6: "1,000", 12.5: "12", 13.5: "14", 1.0: "1", 0.125: "0.12", 0.01: "0.01", 0.0099: "0.0099", 0.0001: "0.0001",
        0.00009: "0.00009000", 0.0: "0.00000000", -2_500.0: "-2500.00000000"},
    "format_price": {
        7_096_000.0: "7096000.00", 1_000.125: "1000.12", 999.9996: "1000.000", 100.0: "100.000", 12.5: "12.5000", 1.0: "1.00000",
        0.0227: "0.022700", 0.0: "0.000000", -2_500.0: "-2500.000000"},
    "format_currency_short": {
        7_096_000.0: "$7.1M", 1_250_000.0: "$1.2M", 999_999.0: "$1000K", 12_500.0: "$12K", 13_500.0: "$14K", 999.6: "$1,000",
        0.5: "$0", 1.5: "$2", -2_500.0: "$-2,500"},
    "format_percent": {
        123_456.78: "123456.78%", -480.0: "-480.00%", 0.125: "0.12%", float("inf"): "inf%", float("-inf"): "-inf%", None: "N/A"},
    "format_money": {2_130.0: "$2,130.00", -400.0: "$-400.00", 1_234_567.125: "$1,234,567.12", None: "N/A"},
}


@pytest.mark.parametrize("name", CASES)
def test_texts_of_reports(spark, name):
    cases = CASES[name]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(cases)], "i int, x double")
    rows = df.select("i", getattr(FM, name)("x").alias("text")).orderBy("i").collect()
    assert {x: r.text for x, r in zip(cases, rows)} == cases


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(5)
    xs = [rng.random() * 10 ** rng.randint(0, 6) for _ in range(500)] + [2.675, 1.005, 0.125, 0.375, 45.125, 99.995]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    rows = df.select("i", FM.round_half_even("x", 2).alias("r")).orderBy("i").collect()
    assert [r.r for r in rows] == [round(x, 2) for x in xs]

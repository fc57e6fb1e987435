"""Number formats of reports and alerts."""

from __future__ import annotations

from deskflow.functions import formats as FM

INPUTS = [7096000.0, 999999.0, 12340.0, 999.6, 0.0227, 0.0012, -2500.0]
EXPECTED = {
    "format_quantity": ["7.10M", "1000K", "12.3K", "1000", "0.02", "0.00", "-2500.00"],
    "format_alert_quantity": ["7.1M", "1000K", "12K", "1,000", "0.02", "0.0012", "-2500.00000000"],
    "format_price": ["7096000.00", "999999.00", "12340.00", "999.600", "0.022700", "0.001200", "-2500.000000"],
    "format_currency_short": ["$7.1M", "$1000K", "$12K", "$1,000", "$0", "$0", "$-2,500"],
}


def test_format_table(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(INPUTS)], "i int, x double")
    cols = [getattr(FM, name)("x").alias(name) for name in EXPECTED]
    rows = df.select("i", *cols).orderBy("i").collect()
    for name, expected in EXPECTED.items():
        assert [r[name] for r in rows] == expected, name


def test_percent_and_money(spark):
    df = spark.createDataFrame([(float("inf"), -400.0), (None, 2130.0), (-480.0, None)], "p double, m double")
    rows = df.select(FM.format_percent("p").alias("p"), FM.format_money("m").alias("m")).collect()
    assert [(r.p, r.m) for r in rows] == [("inf%", "$-400.00"), ("N/A", "$2,130.00"), ("-480.00%", "N/A")]


def test_short_decimal_and_rounding(spark):
    df = spark.createDataFrame([(70.0,), (45.2,), (45.23,), (0.0,), (2.675,)], "x double")
    rows = df.select(FM.short_decimal("x").alias("s"), FM.round_half_even("x", 2).alias("r")).collect()
    assert [r.s for r in rows] == ["70.0", "45.2", "45.23", "0.0", "2.67"]
    assert rows[4].r == 2.67

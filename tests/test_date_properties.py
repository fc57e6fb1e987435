"""Trading dates and report cutoffs agree with plain date arithmetic."""

from __future__ import annotations

import datetime as dt
import random

from deskflow.functions.dates import report_cutoff, trading_date

UTC = dt.timezone.utc


def py_cutoff(t: dt.datetime) -> dt.date:
    d = t.date()
    if d.weekday() == 4:
        return d if t.hour >= 18 else d - dt.timedelta(days=7)
    return d - dt.timedelta(days=(d.weekday() - 4) % 7)


def py_trading_date(t: dt.datetime, h: int) -> dt.date:
    return (t - dt.timedelta(hours=0 if h in (0, 24) else 24 - h)).date()


def test_dates_match_python(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 12, 20, tzinfo=UTC)
    times = [start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 400)) for _ in range(500)]
    times += [dt.datetime(2025, 8, 1, 17, 59, 59, tzinfo=UTC), dt.datetime(2025, 8, 1, 18, 0, tzinfo=UTC),
              dt.datetime(2025, 8, 2, 0, 0, tzinfo=UTC), dt.datetime(2025, 1, 3, 3, 0, tzinfo=UTC)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp")
    rows = df.select("i", report_cutoff("t").alias("c"), trading_date("t", 24).alias("d24"),
                     trading_date("t", 20).alias("d20"), trading_date("t", 0).alias("d0")).orderBy("i").collect()
    for t, r in zip(times, rows):
        naive = t.replace(tzinfo=None)
        assert r.c == py_cutoff(naive), t
        assert r.c.weekday() == 4
        assert (r.d24, r.d20, r.d0) == (py_trading_date(naive, 24), py_trading_date(naive, 20),
                                        py_trading_date(naive, 0)), t

"""Reading CSV downloads of the P&L sheet: any cut into ranges gives the rows that Python's csv module reads."""

from __future__ import annotations

import csv
import random

import pytest

from deskflow.plans import ledger_jobs
from deskflow.sources.ledger import SHEET_HEADERS
from deskflow.sources.sheet import csv_rows, read_sheet

#: Cells made up to trip a reader that cuts lines apart.
CELLS = ["", "plain", "a,b", 'say "so"', "two\nlines", '"', '""', "\n", "x" * 900, 'end"\n', " pad ", "\n\n\n", "größer ✓", "line\n" * 300]


def write_csv(path, header, rows, end):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_read_by_many_tasks_gives_whole_rows(spark, tmp_path, small_ranges, end):
    rng = random.Random(3)
    rows = [[str(i), *rng.choices(CELLS, k=3)] for i in range(400)]
    path = str(tmp_path / "sheet.csv")
    write_csv(path, ["id", "one", 'a "two"\nline header', "three"], rows, end)
    assert spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions() > 50
    table = read_sheet(spark, path, {"three": "c", "id": "a", 'a "two"\nline header': "b"})
    assert sorted((r.a, r.b or "", r.c or "") for r in table.collect()) == sorted((r[0], r[2], r[3]) for r in rows)
    assert csv_rows(spark, path).where("header").count() == 1


def test_import_finds_columns_by_exact_headers(spark, tmp_path):
    sheet = {"Notes": "n\n1", "Order ID": " 104233.0 ", "Total P&L (USD) ": "1,234.50", "Booking Date": "1-Aug-2025", "Client Name": "Ann, Ltd",
             "Revenue Received from Counterparty (USD)": "#REF!", "Client Leg 1": "BTC", "order id": "7"}
    path = str(tmp_path / "sheet.csv")
    write_csv(path, sheet, [sheet.values()] * 2 + [[""] * 8], "\r\n")
    rows = ledger_jobs.sheet_import(spark, path).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0].order_id, rows[0].client_name, str(rows[0].booking_date), float(rows[0].pnl_usd), rows[0].volume_usd) == (
        104233, "Ann, Ltd", "2025-08-01", 1234.5, None)


@pytest.mark.parametrize("header", sorted(SHEET_HEADERS))
def test_a_missing_header_is_an_error(spark, tmp_path, header):
    path = str(tmp_path / "sheet.csv")
    write_csv(path, [f"{h} " if h == header else h for h in SHEET_HEADERS], [["1"] * 6], "\n")
    with pytest.raises(ValueError, match="missing or repeated"):
        ledger_jobs.sheet_import(spark, path)

"""Stored reports: a rerun of one key replaces only that key."""

from __future__ import annotations

import os

from deskflow.sources.sinks import read_reports, report_sink


def test_rerun_replaces_only_its_key(spark, tmp_path):
    path = str(tmp_path / "reports")
    report_sink(spark.createDataFrame([("a", 1), ("b", 2)], "key string, v int"), path, ["key"])
    files_before = {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}
    report_sink(spark.createDataFrame([("a", 10)], "key string, v int"), path, ["key"])
    rows = sorted((r.key, r.v) for r in read_reports(spark, path, ["key"]).collect())
    assert rows == [("a", 10), ("b", 2)]
    # A run that finds nothing for a key clears it for readers.
    nothing = spark.createDataFrame([], "key string, v int")
    report_sink(nothing, path, ["key"], covered=spark.createDataFrame([("b",)], "key string"))
    assert [(r.key, r.v) for r in read_reports(spark, path, ["key"]).collect()] == [("a", 10)]
    # A run that stopped before its keys were written does not count.
    spark.createDataFrame([("a", 99)], "key string, v int").write.parquet(f"{path}/attempt=99999999999999999999-x/rows")
    assert [(r.key, r.v) for r in read_reports(spark, path, ["key"]).collect()] == [("a", 10)]
    # Storing again never removes what an earlier run wrote.
    assert files_before <= {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}


def test_watch_table_versions_stay_readable(spark, tmp_path):
    from deskflow.sources.watchlist import list_versions, read_version, write_version
    base = str(tmp_path / "watch")
    write_version(spark.createDataFrame([("a", "active")], "order_id string, status string"), base)
    write_version(spark.createDataFrame([("a", "completed")], "order_id string, status string"), base)
    # Rows that a stopped job wrote without claiming a number do not count as a version.
    (tmp_path / "watch" / "rows" / "attempt=unfinished").mkdir()
    assert list_versions(spark, base) == [1, 2]
    assert read_version(spark, base, 1).first().status == "active"
    assert read_version(spark, base).first().status == "completed"
    write_version(spark.createDataFrame([("a", "active")], "order_id string, status string"), base)
    assert list_versions(spark, base) == [1, 2, 3]


def test_landed_json_responses_read_with_declared_schema(spark, tmp_path):
    import json

    from deskflow.sources.venue import execution_pages_scan, market_chart_scan
    # Invented landed responses: numbers as text, a failed page with no data.
    pages = [{"request_id": 1, "order_id": "o1", "page_no": 1, "next": "c1", "http_status": 200,
              "fetched_at": "2025-01-01T00:00:00Z",
              "data": [{"ExecID": "e1", "Timestamp": "2025-01-01T00:00:00Z", "Quantity": "1.5"}]},
             {"request_id": 1, "order_id": "o1", "page_no": 2, "cursor": "c1", "http_status": 503,
              "fetched_at": "2025-01-01T00:00:01Z", "data": None}]
    path = tmp_path / "pages.json"
    path.write_text("\n".join(json.dumps(p) for p in pages))
    df = execution_pages_scan(spark, str(path), fmt="json")
    rows = df.orderBy("page_no").collect()
    assert rows[0].data[0].Quantity == "1.5" and rows[1].data is None
    assert df.schema["page_no"].dataType.simpleString() == "int"
    chart = tmp_path / "chart.json"
    chart.write_text(json.dumps({"request_id": 1, "asset": "ABC", "prices": [[1.0, 2.0]], "total_volumes": []}))
    assert market_chart_scan(spark, str(chart), fmt="json").first().prices == [[1.0, 2.0]]

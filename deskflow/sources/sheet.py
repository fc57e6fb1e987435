"""Reading a CSV download of any size with many tasks.

A download is one file, and fields may hold line breaks, so lines can't be cut apart
blindly. Tasks read ranges of lines. A first pass counts the quotes of every range: an
odd number so far means that the next range begins inside a quoted field. With that known,
each task joins its lines to rows by itself. Only rows that cross from one range into the
next are put together afterwards from their pieces, at most two for each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.session import shared_dir

RANGE = ["file", "start"]
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _ranges(lines: DataFrame) -> DataFrame:
    """(file, start, inside): whether each range of lines begins inside a quoted field; one row per range."""
    quotes = lines.groupBy(*RANGE).agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return quotes.select(*RANGE, (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))


def _rows_of_ranges(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins lines to rows: ``piece`` is 0 for whole rows, 1 for the end of an earlier range's row and 2 for a row without its end.

    The whole of a range inside one field is a piece 3. Row 0 of a file's first range is the header.
    """
    columns = ["file", "start", "number", "piece", "row"]
    place, number, held, first = None, 0, [], False

    def unfinished() -> list[tuple]:
        return [(*place, number, 3 if first else 2, "\n".join(held))] if held else []

    for table in tables:
        done = []
        for file, start, inside, line in zip(table["file"], table["start"], table["inside"], table["value"]):
            if (file, start) != place:
                done += unfinished()
                place, number, held, first, odd = (file, start), 0, [], inside, inside
            held.append(line)
            odd ^= line.count('"') % 2 == 1
            if not odd:
                done.append((file, start, number, 1 if first else 0, "\n".join(held)))
                number, held, first = number + 1, [], False
        yield pd.DataFrame(done, columns=columns)
    if held:
        yield pd.DataFrame(unfinished(), columns=columns)


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """(row, header) for every row of a CSV file or folder of files, as text: line breaks in quoted fields don't end a row."""
    shared_dir(spark)
    lines = _lines(spark, path)
    ranges = _ranges(lines).checkpoint()
    read = (lines.join(F.broadcast(ranges), RANGE).select(*RANGE, "inside", "value")
            .mapInPandas(_rows_of_ranges, "file string, start bigint, number bigint, piece int, row string"))
    header = ((F.col("start") == 0) & (F.col("number") == 0)).alias("header")
    whole = read.where("piece = 0").select("row", header)
    pieces = read.where("piece > 0").checkpoint()
    upto = Window.partitionBy("file").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, 0)
    begun = pieces.select("*", F.max(F.when(F.col("piece") == 2, F.col("start"))).over(upto).alias("from"), header)
    crossing = (begun.groupBy("file", "from")
                .agg(F.array_sort(F.collect_list(F.struct("start", "number", "row"))).alias("parts"), F.bool_or("header").alias("header"))
                .select(F.array_join(F.transform("parts", lambda p: p["row"]), "\n").alias("row"), "header"))
    return whole.union(crossing)


def read_sheet(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """The columns of a CSV download named in ``headers`` (header: column name), all as text.

    Columns are found by their exact headers, in any order and among any others. A missing
    or repeated one is an error. Blank lines are no rows. Lines may end in CR LF. Files of a
    folder must all begin with the same header row.
    """
    names = list(spark.read.options(multiLine=True, **CSV_OPTIONS).csv(path).first() or [])
    if names and names[-1]:
        names[-1] = names[-1].removesuffix("\r")
    wrong = [h for h in headers if names.count(h) != 1]
    if wrong:
        raise ValueError(f"{path}: missing or repeated headers {wrong}")
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    rows = csv_rows(spark, path).where("not header").select(F.regexp_replace("row", r"\r\z", "").alias("row")).where("row <> ''")
    cells = rows.select(F.from_csv("row", schema, CSV_OPTIONS).alias("c"))
    return cells.select(*[F.col(f"c.c{names.index(h)}").alias(name) for h, name in headers.items()])

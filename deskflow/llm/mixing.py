"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words. Its documents are laid out in a row, each as
long as its expected number of copies (target / source size), after one random
offset. A document is emitted once for every whole number its stretch crosses, so
the copies of a source always add up to the expected total within one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.llm.words import word_count
from deskflow.session import shared_dir

#: Most copies of one document, and so the largest target as a multiple of the source.
MAX_COPIES = 3
#: Documents of one source and size class are numbered in this many independent slices.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Target words per source, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share the
    sum of all sizes by them. A target stops at MAX_COPIES times its source's size
    and the excess goes to the others by weight. With sources ordered by size over
    weight, those that stop come first; the words left per unit of weight are
    largest exactly where stopping ends, which gives the final level in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    limit = MAX_COPIES * F.col("source_size").cast("double")
    stopped = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - stopped) / weight_left
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _crossings(rate: Column, start: Column, position: Column) -> Column:
    """Whole numbers crossed by the stretch of the document at a position counted from 1."""
    return F.floor(start + rate * position) - F.floor(start + rate * (position - 1))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The documents with the number of copies that the mix takes of each.

    Adds size (words), source_size, target, copies and taken (copies x size), and
    replaces input columns of those names. Null text has size 0, null is a source of
    its own, an empty table gives no rows, and repeated rows count one by one. The
    same rows and seed give the same mix.

    Documents are laid out by size class, which keeps the words taken near the
    target. Positions come from counts per (source, size class, slice), added up in
    two steps, so a source that holds most rows is numbered by many tasks.
    """
    shared_dir(docs.sparkSession)
    cell = ["_source", "_class", "_slice"]
    sized = (docs.drop("source_size", "target", "copies", "taken")
             .withColumn("size", word_count(F.col("text")))
             .withColumn("_source", F.struct(F.col("source")))
             .withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
             .withColumn("_key", F.xxhash64("doc_id", "text"))
             .withColumn("_slice", F.pmod(F.col("_key"), F.lit(SLICES)).cast("int")))
    cells = sized.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()
    classes = cells.groupBy("_source", "_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = source_targets(
        classes.groupBy("_source").agg(F.sum("words").alias("source_size"))
        .select(F.col("_source.source").alias("source"), "source_size"), weights)
    targets = targets.select(F.struct("source").alias("_source"), "source_size", "target")
    earlier = (Window.unboundedPreceding, -1)
    class_start = classes.select("_source", "_class", F.coalesce(F.sum("n").over(
        Window.partitionBy("_source").orderBy("_class").rowsBetween(*earlier)), F.lit(0)).alias("_class_start"))
    cell_start = cells.select(*cell, F.coalesce(F.sum("n").over(
        Window.partitionBy("_source", "_class").orderBy("_slice").rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    starts = (cell_start.join(class_start, ["_source", "_class"]).join(targets, "_source")
              .withColumn("_start", F.col("_start") + F.col("_class_start")).drop("_class_start"))
    position = F.col("_start") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", "_key", "doc_id"))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(65536)) / 65536
    return (sized.join(starts, cell)
            .withColumn("_position", position)
            .withColumn("copies", F.least(_crossings(rate, offset, F.col("_position")), F.lit(MAX_COPIES)))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop(*cell, "_key", "_start", "_position"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns only."""
    return (mix_sources(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "source"), weights, seed)
            .filter("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))

"""Merkle manifest of a documents table: one root digest, and a proof for every document.

Every document is a leaf. The leaves of a source form a tree in the order of their ids,
and the roots of the sources form the tree above. A leaf's place comes from the rank of
its id in the source's bitmap: ids set bits in 64-bit words, the words of all tasks are
merged, and a directory of population counts says how many ids lie before each word. No
leaf is sorted. Digests are put into arrays of slots by place, and each array gives
several levels of its tree at once.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.session import shared_dir, ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that share a parent, levels that one slot array gives, and its number of slots.
ARITY, LEVELS = 3, 7
SLOTS = ARITY ** LEVELS
#: Words of a bitmap whose population counts the directory sums up.
CHUNK_BITS = 9
#: The tree above the sources. Source trees are named ":" and the source, or "" for null, which keeps their order.
TOP = "top"


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document's FIELDS, each as its length in bytes and its value, or a dash for null.

    ``text`` takes the place of the column text, for instance to check another copy of it.
    """
    values = [text if name == "text" and text is not None else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _in_place(leaves: DataFrame) -> DataFrame:
    """The leaves with ``at``, the number of smaller ids in their tree, and ``n``, the number of ids there."""
    keyed = leaves.withColumns({"_word": F.shiftright("id", 6), "_bit": F.expr("cast(id & 63 as int)")})
    words = (keyed.groupBy("tree", "_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
             .withColumns({"_chunk": F.shiftright("_word", CHUNK_BITS), "_ones": F.bit_count("_bits")}).checkpoint())
    before = (Window.unboundedPreceding, -1)
    in_tree = Window.partitionBy("tree")
    directory = (words.groupBy("tree", "_chunk").agg(F.sum("_ones").alias("_ones"))
                 .select("tree", "_chunk", F.sum("_ones").over(in_tree).alias("n"),
                         F.coalesce(F.sum("_ones").over(in_tree.orderBy("_chunk").rowsBetween(*before)), F.lit(0)).alias("_base")))
    in_chunk = Window.partitionBy("tree", "_chunk").orderBy("_word").rowsBetween(*before)
    ranks = (words.withColumn("_before", F.coalesce(F.sum("_ones").over(in_chunk), F.lit(0)))
             .join(directory, ["tree", "_chunk"])
             .select("tree", "_word", "_bits", "n", (F.col("_base") + F.col("_before")).alias("_before")))
    return (keyed.join(ranks, ["tree", "_word"])
            .withColumn("at", F.expr("_before + bit_count(_bits & ~shiftleft(-1L, _bit))"))
            .drop("_word", "_bit", "_bits", "_before"))


def _levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The digests of one slot array, and those of the levels above it up to the array's top.

    Of several digests for one slot the smallest counts. A tree's last node goes up alone, but not past its root.
    """
    slots: dict[int, str] = {}
    for at, digest in zip(nodes["at"] % SLOTS, nodes["digest"]):
        slots[at] = min(digest, slots.get(at, digest))
    levels, left = [[slots[i] for i in range(len(slots))]], int(nodes["n"].iloc[0])
    while left > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
        left = -(-left // ARITY)
    return levels


def _block() -> Column:
    return F.expr(f"at div {SLOTS}").alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every slot array, as the nodes of a smaller tree."""
    def top(key: tuple[str, int], rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "n": [-(-int(rows["n"].iloc[0]) // SLOTS)], "digest": [_levels(rows)[-1][0]]})

    return nodes.select("tree", "at", "n", "digest").groupBy("tree", _block()).applyInPandas(top, "tree string, at bigint, n bigint, digest string").checkpoint()


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their slot arrays, the tops of those, and so on until every tree is one node."""
    rounds = [nodes, _tops(nodes)]
    while (rounds[-1].agg(F.max("n")).first()[0] or 0) > 1:
        rounds.append(_tops(rounds[-1]))
    return rounds


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes with the proof of each: its siblings in the slot array, then the proof of the array's top from ``above``."""
    columns = [*nodes.columns, "before", "after", "subroot", "root"]

    def prove(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=columns)
        levels, top = _levels(rows), top.iloc[0]
        before, after = [], []
        for at in rows["at"] % SLOTS:
            sides = []
            for level in levels[:-1]:
                first = at - at % ARITY
                sides.append(("".join(level[first:at]), "".join(level[at + 1:first + ARITY])))
                at //= ARITY
            before.append([s[0] for s in sides] + list(top["before"]))
            after.append([s[1] for s in sides] + list(top["after"]))
        return rows.assign(before=before, after=after, subroot=top["subroot"], root=top["root"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    schema += ", before array<string>, after array<string>, subroot string, root string"
    return (nodes.groupBy("tree", _block())
            .cogroup(above.groupBy("tree", "block")).applyInPandas(prove, schema))


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first nodes of ``_climb`` with their proofs, from the proofs of the last."""
    for nodes in reversed(rounds[1:-1]):
        above = _with_proofs(nodes, above).select("tree", F.col("at").alias("block"), "before", "after", "subroot", "root").checkpoint()
    return _with_proofs(rounds[0], above)


def _in_order(subroots: DataFrame) -> DataFrame:
    """The sources' roots as nodes of the tree above: numbered by name, in ranges, so that no task orders all."""
    ranged = subroots.repartitionByRange("tree").select("tree", "digest", F.spark_partition_id().alias("part")).checkpoint()
    parts = ranged.groupBy("part").agg(F.count("*").alias("size"))
    offsets = parts.select("part", F.sum("size").over(Window.orderBy("part")).alias("upto"), "size",
                           F.sum("size").over(Window.partitionBy()).alias("n"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("tree"))
    return ranged.withColumn("place", place).join(offsets, "part").select(
        F.lit(TOP).alias("tree"), (F.col("upto") - F.col("size") + F.col("place") - 1).alias("at"), "n", "digest", F.col("tree").alias("source_tree"))


def prove_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, leaf, subroot, root, before, after) and the columns ``keep`` for every document.

    ``before`` and ``after`` hold the joined digests of the siblings left and right of the
    document's node, one entry for each level up to the root; ``folded_root`` and
    ``proof_digest`` read them. A null id comes first in its source, a null source before
    the others. Rows of one source that share an id share a place, which holds the smallest
    of their leaves; the proof of another leaf doesn't lead to the root. Other columns are
    ignored. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit(":"), F.col("source")), F.lit("")).alias("tree"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
        F.col("doc_id").isNull().alias("no_id"), leaf_digest().alias("digest"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]).checkpoint()
    rounds = _climb(_in_place(leaves).checkpoint())
    sources = _in_order(rounds[-1]).checkpoint()
    upper = _climb(sources)
    nothing = F.array().cast("array<string>")
    top = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), nothing.alias("before"), nothing.alias("after"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(upper, top).select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after",
                                        F.col("digest").alias("subroot"), "root").checkpoint()
    return _descend(rounds, above).select(
        F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "before", "after",
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)])


def folded_root(leaf: Column) -> Column:
    """The root that a leaf leads to by the proof in the columns before and after."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def proof_digest() -> Column:
    """Digest of all siblings in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), ""), 256)

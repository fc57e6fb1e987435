"""The trie of conversation prefixes, with members, leaves and savings of every node.

Conversations that begin with the same turns share a node for each shared prefix. Most
prefixes belong to one conversation. A count-min sketch of prefix digests tells which:
where its estimate is one, the prefix has one member, and the node comes straight from
its conversation. Only prefixes that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree. Every node is credited to its smallest
member, and a conversation that is a node's smallest member is so for all longer prefixes
too. So a subtree holds the credits of all its members, less what its own smallest member
got for shorter prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.session import shared_dir

#: Rows of the sketch, and the least and greatest number of counters in each. Rows have twice as many counters as there are prefixes.
SKETCH_ROWS, LEAST_WIDTH, MOST_WIDTH = 4, 1 << 16, 1 << 24
#: Counters in one bitmap of Spark's bitmap functions, and conversation ids that are joined to one text at once.
BITMAP, IDS = 32768, 4096
NO_IDS = sha256(b"").hexdigest()
#: A prefix is known by two 64-bit hashes, its parent by two more.
KEY, PARENT = ["hash_1", "hash_2"], ["parent_1", "parent_2"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, KEY, PARENT, size, last) for every turn, which ends the prefix of that depth.

    Texts are hashed where they are read. The hash of a prefix is the exclusive or of its
    turns' hashes, each mixed with the turn's position.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(i), role, text).alias(f"turn_{i}") for i in (1, 2)], F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_1", "turn_2")
    placed = slim.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead("turn_1").over(order).isNull()})
    placed = placed.withColumns({f"turn_{i}": F.xxhash64("depth", f"turn_{i}") for i in (1, 2)})
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.withColumns({f"hash_{i}": F.bit_xor(f"turn_{i}").over(upto) for i in (1, 2)})
    return hashed.select("conv_id", "depth", *KEY, *[F.col(f"hash_{i}").bitwiseXOR(F.col(f"turn_{i}")).alias(f"parent_{i}") for i in (1, 2)],
                         "size", "last")


def _counter(key: Column, row: int, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), key), F.lit(width)) + F.lit(row * width)


def _maybe_shared(prefixes: DataFrame):
    """A function from a prefix hash to whether its count-min estimate is above one.

    A sketch counts every prefix in one counter of each row, and the smallest of these is
    the estimate, never below the true count. As only one and more than one matter, the
    counters above one are sent out as bits: 8 MB at most, however many prefixes there are.
    """
    spark = prefixes.sparkSession
    width = min(MOST_WIDTH, max(LEAST_WIDTH, 1 << (2 * prefixes.count()).bit_length()))
    counters = (prefixes.select(F.explode(F.array(*[_counter(F.col(KEY[0]), row, width) for row in range(SKETCH_ROWS)])).alias("counter"))
                .groupBy("counter").agg(F.count("*").alias("n")).filter("n > 1"))
    bitmaps = (counters.groupBy(F.expr(f"counter div {BITMAP}").alias("part"))
               .agg(F.bitmap_construct_agg(F.col("counter") % BITMAP).alias("bits")).collect())
    table = np.zeros((SKETCH_ROWS * width // BITMAP, BITMAP // 8), np.uint8)
    for part in bitmaps:
        table[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    sent = spark.sparkContext.broadcast(table.reshape(-1))

    def look_up(*counters: pd.Series) -> pd.Series:
        bits = sent.value
        return pd.Series(np.logical_and.reduce([bits[c >> 3] >> (c & 7) & 1 for c in (s.to_numpy() for s in counters)]))

    check = F.pandas_udf(look_up, "boolean")
    return lambda key: check(*[_counter(key, row, width) for row in range(SKETCH_ROWS)])


def _joined_ids(ends: DataFrame) -> DataFrame:
    """(KEY, ends_sha256): digest of the ids that end at each node, in ascending order and joined by commas.

    Ids are joined in ranges first. The ranges of a node pass through one digest in order, a batch at a time.
    """
    ranges = (ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for table in tables:
            done = []
            for first, second, ids in zip(table[KEY[0]], table[KEY[1]], table["ids"]):
                if node == (first, second):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (first, second), sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    return (ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range").select(*KEY, "ids")
            .mapInPandas(digest, "hash_1 bigint, hash_2 bigint, ends_sha256 string"))


def _subtree_sums(shared: DataFrame, nodes: DataFrame, tails: DataFrame) -> DataFrame:
    """(KEY, n_leaves, saved) of the nodes in ``nodes``."""
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    credits = (nodes.select("conv_id", "own", leaf.alias("leaf"))
               .union(tails.filter("last").select("conv_id", F.lit(0).cast("long"), F.lit(1).cast("long")))
               .groupBy("conv_id").agg(F.sum("own").alias("own"), F.sum("leaf").alias("leaf")))
    totals = shared.join(credits, "conv_id").groupBy(*KEY).agg(F.sum("own").alias("total"), F.sum("leaf").alias("n_leaves"))
    shorter = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return (nodes.select(*KEY, F.coalesce(F.sum("own").over(shorter), F.lit(0)).alias("above"))
            .join(totals, KEY).select(*KEY, "n_leaves", (F.col("total") - F.col("above")).alias("saved")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct prefix of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ids, of
    conversations without turns. Turns are ordered by turn, null first, and repeated turns by
    a hash of their contents. A null role or text is empty. Turns without conv_id are left
    out. Without conversations there are no rows.

    Columns: conv_id, the smallest member; depth, the number of turns; parent_conv_id, the
    parent's conv_id; n_convs, the members; n_children; n_leaves, the childless nodes of the
    subtree; saved_tokens, the bytes that the subtree's nodes save by holding their last text
    once; ends_sha256, a digest of the members that end here. A subtree includes its top.
    """
    shared_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    maybe_shared = _maybe_shared(prefixes)
    screened = prefixes.withColumns({"shared": maybe_shared(F.col(KEY[0])),
                                     "below_shared": (F.col("depth") == 1) | maybe_shared(F.col(PARENT[0]))}).checkpoint()
    tails = screened.filter("not shared")

    ids = prefixes.groupBy("conv_id").agg(F.lit(False).alias("last"))
    if conversations is not None:
        ids = (ids.union(conversations.filter("conv_id is not null").select("conv_id", F.lit(True)))
               .groupBy("conv_id").agg(F.min("last").alias("last")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    whole = ids.select("conv_id", zero.alias("depth"), *[zero.alias(k) for k in KEY], *[none.alias(p) for p in PARENT], zero.alias("size"), "last")
    shared = whole.union(screened.filter("shared").select(whole.columns)).checkpoint()

    nodes = (shared.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
                                      *[F.first(c).alias(c) for c in ("depth", "size", *PARENT)])
             .withColumn("own", (F.col("n_convs") - 1) * F.col("size")).checkpoint())
    below = [F.col(p).alias(k) for p, k in zip(PARENT, KEY)]
    children = nodes.select(*below).union(tails.filter("below_shared").select(*below)).groupBy(*KEY).agg(F.count("*").alias("n_children"))
    grouped = (nodes.join(children, KEY, "left").join(_subtree_sums(shared, nodes, tails), KEY)
               .join(_joined_ids(shared.filter("last")), KEY, "left")
               .select("conv_id", "depth", *PARENT, "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                       F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))

    one = F.lit(1).cast("long")
    local = tails.select("conv_id", "depth", *PARENT, one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
                         one.alias("n_leaves"), zero.alias("saved_tokens"),
                         F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS).alias("ends_sha256"), "below_shared")
    parents = nodes.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own_parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id")
    joining = grouped.union(local.filter("below_shared").drop("below_shared")).join(parents, PARENT, "left")
    return (joining.withColumn("parent_conv_id", own_parent).select(columns)
            .union(local.filter("not below_shared").withColumn("parent_conv_id", F.col("conv_id")).select(columns)))

"""Near-duplicate detection by SimHash fingerprints, compared exactly in tiles.

Each bit of a fingerprint is the majority of that bit over the hashes of a text's
shingles, so similar texts have fingerprints that differ in few bits. All distinct
fingerprints are compared, but not all pairs: fingerprints whose four 16-bit parts have
the same population counts form a tile, and each differing bit changes one count by one.
So two tiles whose counts differ by more than the radius in sum hold no close pair and
are skipped. The others are compared with numpy, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.components import connected_components
from deskflow.session import shared_dir, ship_package

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints that differ in at most so many bits are linked.
RADIUS = 2
#: A fingerprint has four parts, whose population counts of 0 to 16 are the digits of its tile in base 32.
PARTS, BASE = 4, 32
#: Fingerprints on each side of a comparison, pairs compared at once, and shingles counted at once.
BLOCK, PAIRS, CHUNK = 8192, 1 << 20, 4096


def fingerprint(text: bytes | None) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 for texts without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - SHINGLE_WORDS + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        first, last = starts[:n][i:i + CHUNK].tolist(), ends[-n:][i:i + CHUNK].tolist()
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), "<u8", len(first))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def spanning_links(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Close pairs between two arrays of fingerprints, as few as join all that any close pair joins."""
    links, bits, of_each = [], left.view(np.uint64), right.view(np.uint64)
    group = np.arange(len(left) + len(right))
    of_right = group[len(left):]
    step = max(1, PAIRS // max(1, len(right)))
    for start in range(0, len(left), step):
        near = np.bitwise_count(bits[start:start + step, None] ^ of_each) <= RADIUS
        for row in np.flatnonzero(near.any(axis=1)):
            at, hits = start + row, np.flatnonzero(near[row])
            hits = hits[of_right[hits] != group[at]]
            others, first = np.unique(of_right[hits], return_index=True)
            for other, hit in zip(others, hits[first]):
                links.append((int(left[at]), int(right[hit])))
                group[group == group[at]] = other
    return links


def _near_tiles() -> list[int]:
    """What to add to a tile's number for itself and one of every two tiles within the radius."""
    steps = product(range(-RADIUS, RADIUS + 1), repeat=PARTS)
    moves = [sum(d * BASE ** i for i, d in enumerate(step)) for step in steps if sum(map(abs, step)) <= RADIUS]
    return sorted(m for m in moves if m >= 0)


def close_links(prints: DataFrame) -> DataFrame:
    """(a, b): links that join all fingerprints with a chain of close ones, from distinct ones in column fingerprint.

    There are at most 17^4 tiles, so their sizes can be broadcast however many fingerprints there are.
    """
    counts = [f"bit_count(shiftright(fingerprint, {16 * i}) & 65535) * {BASE ** i}" for i in range(PARTS)]
    tiled = prints.select("fingerprint", F.expr(" + ".join(counts)).alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n")).checkpoint()
    blocks = (tiled.join(F.broadcast(sizes), "tile")
              .groupBy("tile", F.expr("cast(pmod(xxhash64(fingerprint), n) as int)").alias("block"))
              .agg(F.collect_list("fingerprint").alias("prints")).checkpoint())
    near = F.explode(F.array(*map(F.lit, _near_tiles())))
    sides = (blocks.select(F.col("tile").alias("own"), F.col("block").alias("own_block"), F.col("prints").alias("left"), near.alias("move"))
             .withColumn("tile", F.col("own") + F.col("move"))
             .join(F.broadcast(sizes), "tile")
             .withColumn("block", F.explode(F.expr("sequence(0, n - 1)")))
             .filter("move > 0 or own_block <= block"))

    def compare(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            links = [link for left, right in zip(table["left"], table["prints"]) for link in spanning_links(left, right)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (sides.select("tile", "block", "left").join(blocks, ["tile", "block"]).select("left", "prints")
            .mapInPandas(compare, "a bigint, b bigint").filter("a <> b").distinct())


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id among the document and all that a chain of links joins to it. Texts are taken
    whole, with A-Z in lower case; a text of one or two words is one shingle. Null and
    blank texts have fingerprint zero, which is linked like any other. Repeated rows stay.
    Rows without doc_id are grouped too, with a null component_id where no other row
    gives one. Further columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)

    def read(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            yield pd.DataFrame({"doc_id": table["doc_id"].astype("Int64"), "fingerprint": [fingerprint(t) for t in table["text"]]})

    prints = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
              .mapInPandas(read, "doc_id bigint, fingerprint bigint").checkpoint())
    found = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(close_links(found).checkpoint())
    joined = found.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

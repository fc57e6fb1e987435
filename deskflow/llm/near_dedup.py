"""Near-duplicate detection by consistent weighted sampling.

A document is a set of five-word shingles, each weighted by its count. A second weight
also falls with the share of documents that hold the shingle, so that texts are alike
if they differ only in common passages. Two texts are similar if their weighted Jaccard
similarity is high enough by either weight: copies of one text are found however many
there are. Improved consistent weighted sampling draws shingles so that two documents
draw the same one with a probability equal to that similarity. Draws are banded to find
candidate pairs, the similarity of every candidate pair is computed from the texts, and
similar texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.components import connected_components
from deskflow.session import shared_dir, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share a band of 5 draws with probability 0.33, and one of 20 bands with 0.9997.
BANDS, BAND_DRAWS = 20, 5
DRAWS = BANDS * BAND_DRAWS
#: Candidates whose draws agree less often than this are dropped: four standard errors below 0.8.
LEAST_AGREEMENT = 0.64
#: Counters of documents per shingle; shingles of one counter share its count.
COUNTERS = 1 << 18
#: Shingles in up to a tenth of all documents weigh 1; more common ones less, down to a half.
COMMON_SHARE, LEAST_WEIGHT = 0.1, 0.5
#: Tasks whose counts are added up at once.
TASKS_ADDED = 512
#: Rows of the tables of random numbers, and shingles whose draws are compared at once.
TABLE_ROWS, CHUNK = 4096, 1024
CACHED_WORDS = 250_000
#: Texts on each side of a block in which all are compared with all, and shingles taken into account at once.
BLOCK, BLOCK_SHINGLES = 256, 8192

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """A 64-bit hash of every word asked for; tasks leave it empty, as their Python worker may live on."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of the five-word shingles of a text, and how often each occurs.

    A text of one to four words is one shingle; null and blank texts have none.
    """
    words = np.fromiter(map(_HASHES.__getitem__, (text or "").split()), np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    if not len(words):
        return words, words.astype(np.int64)
    found = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        found = (found ^ words[i:i + n]) * _MIX
        found ^= found >> np.uint64(29)
    return np.unique(found, return_counts=True)


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(46)).astype(np.int64)


def document_counts(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle of each counter, over a one-column table.

    Tasks count into arrays of fixed size, and the arrays are added in slices, first
    those of TASKS_ADDED tasks each and then their sums. So neither the shuffle per task
    nor the result grows with the table, and a million tasks fit into memory.
    """
    slices = 64

    def count(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for table in tables:
            for text in table.iloc[:, 0]:
                total[np.unique(_counter(shingles(text)[0]))] += 1
        _HASHES.clear()
        yield pd.DataFrame({"slice": range(slices), "tasks": TaskContext.get().partitionId() // TASKS_ADDED,
                            "counts": [part.tobytes() for part in np.split(total, slices)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.int64) for part in parts["counts"])
        return parts.iloc[:1].assign(counts=[total.tobytes()])

    schema = "slice int, tasks int, counts binary"
    sums = texts.mapInPandas(count, schema).groupBy("slice", "tasks").applyInPandas(add, schema)
    rows = sums.groupBy("slice").applyInPandas(add, schema).collect()
    found = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    return np.concatenate([found.get(i, np.zeros(COUNTERS // slices, np.int64)) for i in range(slices)])


def shingle_weights(counts: np.ndarray, documents: int) -> np.ndarray:
    """The weight of each counter's shingles: inverse document frequency, held between LEAST_WEIGHT and 1.

    It depends on shares only, so the same texts get the same verdicts in a small and a large table.
    """
    share = np.maximum(counts, 1) / max(documents, 1)
    return np.clip(np.log(share) / np.log(COMMON_SHARE), LEAST_WEIGHT, 1).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling with tables of random numbers.

    Each draw needs two gamma variates and one uniform per shingle. They come from
    three fixed tables, at rows that different bits of the shingle's hash choose.
    """

    def __init__(self) -> None:
        random = np.random.default_rng(20)
        shape = (TABLE_ROWS, DRAWS)
        self._scale = random.gamma(2, 1, shape).astype(np.float32)
        self._log_level = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self._shift = random.random(shape, np.float32)

    def draw(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit draw for each of DRAWS: which shingle, and at which weight level."""
        best = np.full(DRAWS, np.inf, np.float32)
        drawn = np.zeros(DRAWS, np.uint64)
        at = np.arange(DRAWS)
        for i in range(0, len(found), CHUNK):
            part = found[i:i + CHUNK]
            row = [((part >> np.uint64(bits)) % np.uint64(TABLE_ROWS)).astype(np.intp) for bits in (0, 12, 24)]
            scale, shift = self._scale[row[0]], self._shift[row[1]]
            level = np.floor(np.log(weights[i:i + CHUNK])[:, None] / scale + shift)
            value = self._log_level[row[2]] - scale * (level - shift + 1)
            first = value.argmin(axis=0)
            least = value[first, at]
            better = least < best
            best[better] = least[better]
            drawn[better] = ((part[first] + level[first, at].astype(np.int64).view(np.uint64)) * _MIX)[better]
        return drawn


def _weighted(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a text, their counts, and their counts times the weights of their counters."""
    found, times = shingles(text)
    times = times.astype(np.float32)
    return found, times, weights[_counter(found)] * times


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over sum of the larger weights of two weighted shingle sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum()) + float(b[1].sum()) - shared
    return shared / total if total else 0.0


def text_similarity(a: str | None, b: str | None, weights: np.ndarray) -> float:
    """The larger weighted Jaccard similarity of two texts: by counts alone, or also by the weights of common shingles."""
    (a_found, *of_a), (b_found, *of_b) = _weighted(a, weights), _weighted(b, weights)
    return max(weighted_jaccard((a_found, x), (b_found, y)) for x, y in zip(of_a, of_b))


def _band_keys(drawn: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in drawn.reshape(BANDS, BAND_DRAWS).T:
        key = (key ^ column) * _MIX
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _agreement(a: bytes, b: bytes) -> float:
    """Share of equal draws of two texts, by the weight for which it is larger."""
    x, y = (np.resize(np.frombuffer(draws, np.uint8), (2, DRAWS)) for draws in (a, b))
    return float((x == y).mean(axis=1).max())


def _sketches(texts: DataFrame, weights) -> DataFrame:
    """(text_id, bands, draws): band keys for the search, one byte of each draw for the estimate.

    Texts with common shingles are drawn from by both weights; for others the two are the same.
    """
    def sketch(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for table in tables:
            ids, bands, draws = [], [], []
            for text_id, text in zip(table["text_id"], table["text"]):
                found, times, weight = _weighted(text, weights.value)
                if len(found):
                    drawn = [sampler.draw(found, w) for w in ([times] if np.array_equal(times, weight) else [times, weight])]
                    ids.append(text_id)
                    bands.append(np.concatenate([_band_keys(d) for d in drawn]))
                    draws.append((np.concatenate(drawn) >> np.uint64(56)).astype(np.uint8).tobytes())
            if ids:
                yield pd.DataFrame({"text_id": ids, "bands": bands, "draws": draws})
        _HASHES.clear()

    return texts.mapInPandas(sketch, "text_id bigint, bands array<bigint>, draws binary")


def _buckets(sketches: DataFrame) -> DataFrame:
    """(bucket, wide, text_id, centre) for every bucket of at least two texts.

    Copies of one original can differ from each other more than from the original. So
    the centre of a bucket is its text with the most company over all bands, which an
    original has. Wide buckets hold the texts that share a band. Narrow ones, of two
    neighbouring bands, add a nearby centre each.
    """
    wide = sketches.select("text_id", F.explode(F.array_distinct("bands")).alias("bucket"), F.lit(True).alias("wide"))
    narrow = sketches.select("text_id", F.explode(F.array_distinct(F.expr(
        f"transform(bands, (band, i) -> xxhash64(band, bands[if(i % {BANDS} = {BANDS - 1}, i - {BANDS - 1}, i + 1)]))"))).alias("bucket"),
        F.lit(False).alias("wide"))
    sizes = wide.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    company = wide.join(sizes, "bucket").groupBy("text_id").agg(F.sum("n").alias("company")).checkpoint()
    buckets = wide.union(narrow).join(company, "text_id")
    centres = (buckets.groupBy("bucket", "wide").agg(F.max(F.struct("company", "text_id")).alias("centre"), F.count("*").alias("n"))
               .filter("n > 1").select("bucket", "wide", F.col("centre.text_id").alias("centre")))
    return buckets.join(centres, ["bucket", "wide"]).select("bucket", "wide", "text_id", "centre")


def _open_blocks(buckets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(bucket, i, j, part, text_id, component): the texts that a comparison with centres leaves open, in blocks.

    Texts that a chain of similar ``pairs`` joins are settled among themselves. In each
    wide bucket the others are still to be compared with each other and with the group
    of the centre. Both are dealt into parts of about BLOCK texts, and block (i, j) holds
    parts i and j, so every open pair of a bucket meets in one block of bounded size.
    """
    components = connected_components(pairs.select("a", "b")).withColumnRenamed("node", "text_id")
    placed = (buckets.filter("wide").join(components, "text_id", "left")
              .join(components.select(F.col("text_id").alias("centre"), F.col("component").alias("home")), "centre", "left")
              .select("bucket", "text_id", F.coalesce("component", "text_id").alias("component"),
                      (F.coalesce("component", "text_id") == F.coalesce("home", "centre")).alias("at_home")))
    away = F.when(~F.col("at_home"), F.col("component"))
    parts = (placed.groupBy("bucket").agg(F.count(away).alias("n_away"), F.count("*").alias("n"), F.min(away).alias("first"), F.max(away).alias("last"))
             .filter("n_away > 0 and (n - n_away > 1 or first <> last)")
             .selectExpr("bucket", f"cast(ceil(n_away / {BLOCK}) as int) as p", f"cast(ceil((n - n_away) / {BLOCK}) as int) as q"))
    return (placed.join(parts, "bucket")
            .withColumn("part", F.expr("cast(if(at_home, p + pmod(xxhash64(text_id), q), pmod(xxhash64(text_id), p)) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, if(at_home, p, p + q) - 1)")))
            .select("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "text_id", "component"))


def _sides(key: tuple, block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of both parts of a block, and which pairs between them are open."""
    part, component = block["part"].to_numpy(), block["component"].to_numpy()
    left, right = np.flatnonzero(part == key[1]), np.flatnonzero(part == key[2])
    return left, right, component[left][:, None] != component[right]


def block_similarities(texts: list[str], left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``text_similarity`` of every text numbered in ``left`` with every other text numbered in ``right``."""
    found, rows = [], []
    for row, text in enumerate(texts):
        shingle, times = shingles(text)
        again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found.append(np.rec.fromarrays([np.repeat(shingle, times), again.astype(np.uint64)]))
        rows.append(np.full(len(again), row))
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found["f1"], found["f0"]))
    found, rows = found[order], rows[order]
    column = np.cumsum(np.concatenate([[0], (found[1:] != found[:-1]).astype(np.int64)])) if len(found) else rows
    weight = weights[_counter(found["f0"])]
    best = np.zeros((len(left), len(right)))
    for of_each in ([np.ones_like(weight)] if (weight == 1).all() else [np.ones_like(weight), weight]):
        total = np.bincount(rows, of_each, len(texts))
        shared = np.zeros_like(best)
        common = np.bincount(column)[column] > 1
        at, row, value = np.unique(column[common], return_inverse=True)[1], rows[common], np.sqrt(of_each[common])
        n = int(at.max(initial=-1)) + 1
        for start in range(0, n, BLOCK_SHINGLES):
            some = slice(*np.searchsorted(at, [start, start + BLOCK_SHINGLES]))
            table = np.zeros((len(texts), min(n - start, BLOCK_SHINGLES)), np.float32)
            table[row[some], at[some] - start] = value[some]
            shared += table[left] @ table[right].T
        every = total[left][:, None] + total[right] - shared
        best = np.maximum(best, np.divide(shared, every, out=np.zeros_like(best), where=every > 0))
    return best


def _pairs_in_blocks(blocks: DataFrame, draws: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """(a, b, similarity) of the open pairs in blocks that reach SIMILARITY.

    Draws are compared first, and only texts with a likely partner are read.
    """
    def likely(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        left, right, unsettled = _sides(key, block)
        drawn = np.stack([np.resize(np.frombuffer(d, np.uint8), (2, DRAWS)) for d in block["draws"]])
        hit = np.zeros(len(block), bool)
        for i, row in enumerate(left):
            near = unsettled[i] & ((drawn[right] == drawn[row]).mean(axis=2).max(axis=1) >= LEAST_AGREEMENT)
            hit[right[near]] = True
            hit[row] |= near.any()
        return block.loc[hit, ["bucket", "i", "j", "part", "text_id", "component"]]

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        left, right, unsettled = _sides(key, block)
        found = block_similarities(list(block["text"]), left, right, weights.value)
        _HASHES.clear()
        i, j = np.nonzero(unsettled & (found >= SIMILARITY))
        a, b = block["text_id"].to_numpy()[left[i]], block["text_id"].to_numpy()[right[j]]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "similarity": found[i, j]})

    key = ["bucket", "i", "j"]
    close = blocks.join(draws, "text_id").groupBy(*key).applyInPandas(likely, blocks.schema)
    return (close.join(texts, "text_id").groupBy(*key).applyInPandas(compare, "a bigint, b bigint, similarity double")
            .dropDuplicates(["a", "b"]))


def similar_pairs(texts: DataFrame, leaders: DataFrame) -> DataFrame:
    """(a, b, similarity) of pairs that reach SIMILARITY, from texts (text_id, text).

    Only texts named in ``leaders`` (text_id) are compared, so that of equal texts one is.
    Every text is compared with the centres of its buckets, which settles groups of copies
    at a cost in proportion to their size. Texts that share a band and are not joined by
    then are compared with each other.
    """
    spark = texts.sparkSession
    ship_package(spark)
    counts = document_counts(texts.select("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(counts, texts.count()))
    sketches = _sketches(texts, weights).join(leaders, "text_id", "left_semi").checkpoint()
    draws = sketches.select("text_id", "draws")

    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_agreement(x, y) for x, y in zip(a, b)], dtype=float)

    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        found = pd.Series([text_similarity(x, y, weights.value) for x, y in zip(a, b)], dtype=float)
        _HASHES.clear()
        return found

    # Spark would work out a deterministic function once for the filter on it and again for the column.
    compare = F.pandas_udf(similarity, "double").asNondeterministic()

    def with_both(pairs: DataFrame, side: DataFrame, value: str) -> DataFrame:
        return (pairs.join(side.select(F.col("text_id").alias("a"), F.col(value).alias("of_a")), "a")
                .join(side.select(F.col("text_id").alias("b"), F.col(value).alias("of_b")), "b"))

    buckets = _buckets(sketches).checkpoint()
    candidates = (buckets.filter("text_id <> centre")
                  .select(F.least("text_id", "centre").alias("a"), F.greatest("text_id", "centre").alias("b")).distinct())
    likely = (with_both(candidates, draws, "draws")
              .filter(F.pandas_udf(agreement, "double")("of_a", "of_b") >= LEAST_AGREEMENT).select("a", "b").checkpoint())
    pairs = (with_both(likely, texts, "text")
             .select("a", "b", compare("of_a", "of_b").alias("similarity"))
             .filter(F.col("similarity") >= SIMILARITY).checkpoint())
    one_each = texts.join(leaders, "text_id", "left_semi").dropDuplicates(["text_id"])
    return pairs.union(_pairs_in_blocks(_open_blocks(buckets, pairs), draws, one_each, weights))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, links, kept) for every document.

    ``group_id`` is the largest doc_id among the document and everything joined to it
    by a chain of similar texts; only that document is kept. ``links`` counts the
    similar pairs that were confirmed for its text. Equal texts are one text here. Null
    and blank texts resemble nothing but their equals. Rows that share a doc_id are one
    document; rows without one are kept and form no group. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = rows.filter("doc_id is not null")
    members = named.select("doc_id", F.sha2("text", 256).alias("key"))
    leaders = members.groupBy("key").agg(F.max("doc_id").alias("text_id")).checkpoint()
    pairs = similar_pairs(named.withColumnRenamed("doc_id", "text_id"), leaders.select("text_id")).checkpoint()
    groups = connected_components(pairs.select("a", "b")).withColumnRenamed("node", "text_id")
    largest = groups.groupBy("component").agg(F.max("text_id").alias("group_id"))
    links = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count("*").alias("links"))
    classes = (leaders.join(groups.join(largest, "component").select("text_id", "group_id"), "text_id", "left")
               .join(links, "text_id", "left")
               .select("key", F.coalesce("group_id", "text_id").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")))
    grouped = members.join(classes, "key").select("doc_id", "group_id", "links", (F.col("doc_id") == F.col("group_id")).alias("kept"))
    alone = rows.filter("doc_id is null").selectExpr("doc_id", "cast(null as bigint) as group_id", "0L as links", "true as kept")
    return grouped.unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that ``near_duplicate_groups`` keeps, with their own columns only."""
    dropped = near_duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

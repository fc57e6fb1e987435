"""Quality rules: text statistics and an n-gram likelihood ratio against the raw corpus.

Hashed word and word-pair counts of trusted documents and of the whole corpus give
two multinomials. A document's score is the mean, over its words and word pairs, of
the log of trusted over raw probability: above 0 it reads like the trusted text,
well below 0 it reads like what the trusted text lacks. Every document is compared
with one fixed threshold, so the same corpus always gives the same verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.words import WORD, words
from deskflow.session import shared_dir

#: Document ids in one bitmap, and bitmaps that are broadcast at most (256 MB, two billion ids).
ID_RANGE, BROADCAST_RANGES = 32768, 65536
#: Counters of each multinomial.
BUCKETS = 65536
#: Words and word pairs that the trusted counts start with.
PRIOR_NGRAMS = 4 * BUCKETS
#: Mean log ratio below which a document is rejected.
THRESHOLD = -0.2
#: Documents with fewer words, or a larger share of words in repeated three-word windows, fail outright.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Numbers of the counters that the array column ``words`` falls into: each word, then each pair.
NGRAMS = f"""
    transform(array(words), w -> concat(
        transform(w, x -> cast(pmod(xxhash64(x), {BUCKETS}) as int)),
        if(size(w) > 1,
           transform(sequence(1, size(w) - 1), i -> cast(pmod(xxhash64(w[i - 1], w[i]), {BUCKETS}) as int)),
           array())))[0]"""

#: Words that lie in a three-word window found at least twice in ``words``. Window hashes
#: that are all different prove that there is none; otherwise the windows themselves are
#: sorted and compared with their neighbours.
REPEATED_WORDS = """
    transform(array(words), w -> if(size(w) < 4, 0, transform(array(sequence(0, size(w) - 3)), starts ->
        if(size(array_distinct(transform(starts, i -> xxhash64(w[i], w[i + 1], w[i + 2])))) = size(starts), 0,
           transform(
               array(sort_array(transform(starts, i -> struct(concat_ws(' ', w[i], w[i + 1], w[i + 2]) as gram, i as at)))),
               s -> size(array_distinct(flatten(transform(
                   filter(starts, k -> (k > 0 and s[k].gram = s[greatest(k - 1, 0)].gram)
                                       or (k < size(s) - 1 and s[k].gram = s[least(k + 1, size(s) - 1)].gram)),
                   k -> array(s[k].at, s[k].at + 1, s[k].at + 2))))))[0]))[0]))[0]"""


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    return F.transform(F.array(lines), lambda found: F.size(found) - F.size(F.array_distinct(found)))[0]


def text_statistics(docs: DataFrame) -> DataFrame:
    """The documents with ``words`` and the counts that the fixed rules look at.

    Adds words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed, and replaces input columns of those names. Null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.withColumn("words", words(F.col("text")))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": _repeated_lines(text).cast("long"),
                "n_repeat_words": F.expr(REPEATED_WORDS).cast("long"),
            })
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))


def _with_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(text, trusted) of every document; ``trusted`` is 1 for those named in ``trusted_ids``, else null.

    Ids travel as bitmaps of 4 KB for each ID_RANGE of them, which are sent to the texts.
    Past BROADCAST_RANGES bitmaps Spark joins them as it sees fit.
    """
    shared_dir(docs.sparkSession)
    bit = F.expr(f"cast(doc_id as bigint) & {ID_RANGE - 1}")
    part = F.expr(f"shiftright(cast(doc_id as bigint), {ID_RANGE.bit_length() - 1})")
    bitmaps = trusted_ids.filter("doc_id is not null").groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")).checkpoint()
    side = F.broadcast(bitmaps) if bitmaps.count() <= BROADCAST_RANGES else bitmaps
    byte = "cast(conv(hex(substring(bits, cast(bit div 8 + 1 as int), 1)), 16, 10) as int)"
    return (docs.select("text", part.alias("part"), bit.alias("bit")).join(side, "part", "left")
            .select("text", F.expr(f"nullif(shiftright({byte}, cast(bit % 8 as int)) & 1, 0)").alias("trusted")))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row with ``ratios``: the log ratio of every counter, in order.

    Raw counts cover every document, trusted counts all those named in ``trusted_ids``.
    Raw counters start at one. Trusted counters start at PRIOR_NGRAMS in total, spread like
    the raw text, so little trusted text moves the ratios little and none leaves them at 0.
    """
    counts = (_with_trusted(docs, trusted_ids)
              .select("trusted", words(F.col("text")).alias("words"))
              .select("trusted", F.explode(F.expr(NGRAMS)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")))
    buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(counts, "bucket", "left").na.fill(0)
            .agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias("counts"),
                 F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
            .select(F.expr(f"""transform(transform(counts, c -> named_struct('trusted', c.trusted, 'share', (c.raw + 1) / (raw + {BUCKETS}))),
                c -> ln((c.trusted + {PRIOR_NGRAMS} * c.share) / ((trusted + {PRIOR_NGRAMS}) * c.share)))""").alias("ratios")))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Every document with its statistics, ``score`` and ``kept``.

    ``kept`` is false for documents that fail a fixed rule or score below THRESHOLD.
    A document without words scores 0 and fails. Repeated rows are judged alike, an
    empty table gives no rows, and input columns named like results are replaced.
    """
    ratios = log_ratios(docs, trusted_ids)
    scored = text_statistics(docs).withColumn("_ratios", ratios.scalar()).withColumn("score", F.expr(
        f"""transform(array({NGRAMS}), grams -> if(size(grams) = 0, 0D,
                aggregate(grams, 0D, (total, g) -> total + _ratios[g]) / size(grams)))[0]"""))
    return (scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD))
            .drop("words", "_ratios"))


def drop_poor_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns only."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return judge_quality(rows, trusted_ids).filter("kept").select("_row.*")

"""Small corpora built for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Texts that trip up careless code: null, blank, other white space, symbols, scripts, long runs.
ODD_TEXTS = [None, "", "   ", "\n\n", "one", "two words", "a b c d e", " lead and trail \n", "tab\tand\rfeed\x0bhere\x0cnow",
             "non breaking   wide", "İstanbul ΣΣ straße", "\U0001f469‍\U0001f4bb codes",
             "日本語の文" * 20, "x" * 5000, "# * $ % & | < >", "a\x1cb \x85 c", "same line\nsame line\nsame line"]


def prose(seed: int, n_words: int) -> str:
    """Random words from a vocabulary of 600, in lines of 12."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "en", "i", "or", "u") for c in ("", "l", "ne", "s", "t", "ving", "xo", "zed", "mi", "ka")]
    chosen = [rng.choice(words) for _ in range(n_words)]
    return "\n".join(" ".join(chosen[i:i + 12]) for i in range(0, n_words, 12))


def documents(spark, texts, first_id: int = 0):
    """A documents table with one row per text, over three sources and null."""
    sources = ["web", "books", None, "code"]
    rows = [(first_id + i, t, "en", sources[i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)

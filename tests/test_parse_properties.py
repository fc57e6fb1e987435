"""Money and id parsing agree with a plain-Python statement of the same rules."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from deskflow.functions.text import parse_amount, parse_integer_id

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n  　"


def py_amount(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.replace(",", "").strip(SPACE)
    if not PLAIN.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 20 else None


def py_id(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        return None
    value = int(t.split(".")[0])
    return value if -2 ** 63 <= value < 2 ** 63 else None


def random_texts(seed: int, n: int = 800) -> list[str | None]:
    rng = random.Random(seed)
    alphabet = "0123456789" * 4 + ",,..-+eE$() " + " x#"
    out: list[str | None] = [None, "", " ", "1,234.50", "-400", "$5", "(5.00)", "#REF!", "1e3", ".5", "5.",
                             " 104233 ", "104233.0", "104233.00", "1.5e-9", "99999999999999999999999"]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))))
    return out


def test_amounts_and_ids_match_python(spark):
    texts = random_texts(11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_amount("t").alias("a"), parse_integer_id("t").alias("o")).orderBy("i").collect()
    bad = [(t, r.a, py_amount(t)) for t, r in zip(texts, rows) if r.a != py_amount(t)]
    bad += [(t, r.o, py_id(t)) for t, r in zip(texts, rows) if r.o != py_id(t)]
    assert not bad, bad[:5]

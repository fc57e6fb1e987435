"""Text cleaning and number parsing as native Spark SQL expressions.

Venue and spreadsheet numbers arrive as text. Each helper takes a SQL
expression (usually a column name) and returns a ``Column`` built from one
SQL expression, so it runs inside whole-stage code generation and costs the
driver a single call to build, however many functions it combines. The
``*_sql`` variants return the SQL text itself, for composing helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end (no-break space included).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional decimal exponent. ASCII digits only.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer id, optionally signed or written with a point and zeros ("104233.0").
INTEGER_ID = r"^[+-]?[0-9]+(\.0+)?$"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expr(sql: str) -> Column:
    """A Column from one SQL expression."""
    return F.expr(sql)


def trim_space_sql(c: str) -> str:
    return f"regexp_replace({c}, {sql_string(EDGE_SPACE)}, '')"


def trim_space(c: str) -> Column:
    """Remove white space, Unicode included, from both ends."""
    return expr(trim_space_sql(c))


def blank_to_null_sql(c: str) -> str:
    t = trim_space_sql(c)
    return f"nullif({t}, '')"


def blank_to_null(c: str) -> Column:
    """Trimmed text, or null when nothing but white space is left."""
    return expr(blank_to_null_sql(c))


def has_text_sql(c: str) -> str:
    return f"coalesce({c} RLIKE {sql_string(r'(?U)\S')}, false)"


def has_text(c: str) -> Column:
    """True when the text holds a non-white-space character; false for null."""
    return expr(has_text_sql(c))


def first_word_sql(c: str) -> str:
    return f"nullif(regexp_extract({c}, {sql_string(r'(?U)(\S+)')}, 1), '')"


def first_word(c: str) -> Column:
    """The first run of non-white-space characters, or null."""
    return expr(first_word_sql(c))


def parse_amount_sql(c: str, precision: int = 28, scale: int = 8) -> str:
    t = trim_space_sql(f"replace({c}, ',', '')")
    return (f"CASE WHEN {t} RLIKE {sql_string(PLAIN_NUMBER)} "
            f"THEN try_cast({t} AS DECIMAL({precision},{scale})) END")


def parse_amount(c: str, precision: int = 28, scale: int = 8) -> Column:
    """Money text to an exact decimal.

    Commas are removed and the rest is trimmed; what is left must be a plain
    number, else the result is null ('$5', '(5.00)', '#REF!' and blanks).
    """
    return expr(parse_amount_sql(c, precision, scale))


def is_plain_number_sql(c: str) -> str:
    return f"({trim_space_sql(c)} RLIKE {sql_string(PLAIN_NUMBER)})"


def parse_number_sql(c: str) -> str:
    t = trim_space_sql(c)
    return f"CASE WHEN {t} RLIKE {sql_string(PLAIN_NUMBER)} THEN try_cast({t} AS DOUBLE) END"


def parse_number(c: str) -> Column:
    """Venue number text to a double; null for null or for anything not plain."""
    return expr(parse_number_sql(c))


def number_or_zero_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 0.0D ELSE {parse_number_sql(c)} END"


def number_or_zero(c: str) -> Column:
    """Number text to a double where a missing value means 0.

    Text that is present but not a number stays null, so callers can drop the
    row; see ``numbers_readable``.
    """
    return expr(number_or_zero_sql(c))


def numbers_readable_sql(*cols: str) -> str:
    return " AND ".join(f"({c} IS NULL OR {is_plain_number_sql(c)})" for c in cols)


def numbers_readable(*cols: str) -> Column:
    """True when each column is null or a plain decimal number."""
    return expr(numbers_readable_sql(*cols))


def parse_integer_id_sql(c: str) -> str:
    t = trim_space_sql(c)
    return (f"CASE WHEN {t} RLIKE {sql_string(INTEGER_ID)} "
            f"THEN try_cast(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


def parse_integer_id(c: str) -> Column:
    """Trimmed integer text ('104233', ' 104233 ', '104233.0') to a bigint."""
    return expr(parse_integer_id_sql(c))

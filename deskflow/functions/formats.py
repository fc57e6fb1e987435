"""Number formats of the desk's messages and reports.

Each formatter is one SQL ``CASE`` over ``format_number``, which rounds the
exact value to nearest with ties to even (doubles by their exact binary value,
decimals exactly). Tiers are always chosen on the unrounded value, so 999,999
prints as '1000K'. Arguments are SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column

from deskflow.functions.text import expr


def fixed_sql(x: str, decimals: int, commas: bool = True) -> str:
    """Fixed-point text of x, rounded to nearest with ties to even on its exact value.

    ``format_number`` alone pads a double's shortest decimal form, which is not
    its exact value once more digits are asked for than that form has (a large
    number with 8 decimals). The integer part and the fractional part are
    therefore formatted apart: the fraction ``|x| - floor(|x|)`` is exact, a
    rounded fraction of 1 carries into the integer part, and with no decimals
    a tie goes to the even integer. A negative zero keeps its sign, as in
    Python's formatting.
    """
    ax = f"abs({x})"
    ip = f"floor({ax})"
    fp = f"({ax} - {ip})"
    if decimals == 0:
        carry = f"CASE WHEN {fp} > 0.5 OR ({fp} = 0.5 AND {ip} % 2 = 1) THEN 1 ELSE 0 END"
        digits = None
    else:
        frac = f"format_number({fp}, {decimals})"
        carry = f"CASE WHEN {frac} LIKE '1%' THEN 1 ELSE 0 END"
        digits = f"substring({frac}, 3)"
    whole = f"(try_cast({ip} AS DECIMAL(38,0)) + {carry})"
    whole_text = f"format_number({whole}, 0)" if commas else f"CAST({whole} AS STRING)"
    body = whole_text if digits is None else f"concat({whole_text}, '.', {digits})"
    plain = f"format_number({x}, {decimals})" if commas else f"replace(format_number({x}, {decimals}), ',', '')"
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN isnan({x}) OR {ax} = CAST('Infinity' AS DOUBLE) THEN {plain} "
            f"WHEN {x} < 0 OR CAST({x} AS STRING) LIKE '-%' THEN concat('-', {body}) ELSE {body} END")


def fixed(x: str, decimals: int, commas: bool = True) -> Column:
    """Fixed-point text with the given decimals, with or without thousands commas."""
    return expr(fixed_sql(x, decimals, commas))


def _tiered_sql(x: str, tiers: list[tuple[float, int]], last: int, commas: bool = False) -> str:
    """Pick the decimals by the first threshold that x reaches, else ``last``."""
    branches = " ".join(f"WHEN {x} >= {threshold} THEN {fixed_sql(x, decimals, commas)}"
                        for threshold, decimals in tiers)
    return f"CASE {branches} ELSE {fixed_sql(x, last, commas)} END"


def _scaled_sql(v: str) -> str:
    """0, 1 or 2 decimals for a value already scaled to M or K, no commas."""
    return _tiered_sql(v, [(100, 0), (10, 1)], 2)


def format_quantity_sql(q: str) -> str:
    q = f"CAST({q} AS DOUBLE)"
    return (f"CASE WHEN {q} >= 1000000 THEN concat({_scaled_sql(f'({q} / 1000000)')}, 'M') "
            f"WHEN {q} >= 1000 THEN concat({_scaled_sql(f'({q} / 1000)')}, 'K') "
            f"ELSE {_scaled_sql(q)} END")


def format_quantity(q: str) -> Column:
    """Short quantity for status reports: '7.10M', '12.3K', '1000', '0.02'."""
    return expr(format_quantity_sql(q))


def format_alert_quantity_sql(q: str) -> str:
    q = f"CAST({q} AS DOUBLE)"
    return (f"CASE WHEN {q} >= 1000000 THEN concat({fixed_sql(f'({q} / 1000000)', 1, False)}, 'M') "
            f"WHEN {q} >= 1000 THEN concat({fixed_sql(f'({q} / 1000)', 0, False)}, 'K') "
            f"WHEN {q} >= 1 THEN {fixed_sql(q, 0, True)} "
            f"WHEN {q} >= 0.01 THEN {fixed_sql(q, 2, False)} "
            f"WHEN {q} >= 0.0001 THEN {fixed_sql(q, 4, False)} "
            f"ELSE {fixed_sql(q, 8, False)} END")


def format_alert_quantity(q: str) -> Column:
    """Quantity for live alerts: '7.1M', '12K', '1,000', '0.02', '0.0012'."""
    return expr(format_alert_quantity_sql(q))


def format_price_sql(p: str) -> str:
    return _tiered_sql(f"CAST({p} AS DOUBLE)", [(1000, 2), (100, 3), (10, 4), (1, 5)], 6)


def format_price(p: str) -> Column:
    """Price for status reports, more decimals for smaller prices, no commas."""
    return expr(format_price_sql(p))


def format_currency_short_sql(x: str) -> str:
    x = f"CAST({x} AS DOUBLE)"
    return (f"CASE WHEN {x} >= 1000000 THEN concat('$', {fixed_sql(f'({x} / 1000000)', 1, False)}, 'M') "
            f"WHEN {x} >= 1000 THEN concat('$', {fixed_sql(f'({x} / 1000)', 0, False)}, 'K') "
            f"ELSE concat('$', {fixed_sql(x, 0, True)}) END")


def format_currency_short(x: str) -> Column:
    """Chart axis dollars: '$7.1M', '$12K', '$1,000', '$-2,500'."""
    return expr(format_currency_short_sql(x))


def format_money_sql(x: str) -> str:
    return f"coalesce(concat('$', {fixed_sql(x, 2, True)}), 'N/A')"


def format_money(x: str) -> Column:
    """'$1,234.50'; negatives print as '$-400.00'; null prints 'N/A'."""
    return expr(format_money_sql(x))


def format_percent_sql(x: str, decimals: int = 2) -> str:
    text = (f"CASE WHEN {x} = CAST('Infinity' AS DOUBLE) THEN 'inf' "
            f"WHEN {x} = CAST('-Infinity' AS DOUBLE) THEN '-inf' "
            f"ELSE {fixed_sql(x, decimals, False)} END")
    return f"coalesce(concat({text}, '%'), 'N/A')"


def format_percent(x: str, decimals: int = 2) -> Column:
    """'12.34%' for a value already in percent; infinity prints 'inf%'; null 'N/A'."""
    return expr(format_percent_sql(x, decimals))


def short_decimal_sql(x: str) -> str:
    return f"regexp_replace({fixed_sql(x, 2, False)}, '(\\\\.[0-9])0$', '$1')"


def short_decimal(x: str) -> Column:
    """A value rounded to 2 decimals in its shortest form with at least one decimal.

    '70.0', '45.2', '45.23' and '0.0', as a float prints after rounding.
    """
    return expr(short_decimal_sql(x))


def round_half_even_sql(x: str, decimals: int) -> str:
    return f"CAST({fixed_sql(x, decimals, False)} AS DOUBLE)"


def round_half_even(x: str, decimals: int) -> Column:
    """Round a double to nearest, ties to even, on its exact binary value."""
    return expr(round_half_even_sql(x, decimals))

"""Rates, percentage changes and the two rounding modes used in published figures.

Operands are column names or SQL expressions of type double. Spark's ``round`` and ``bround``
operate on a double's shortest decimal representation, which matches neither mode, so both are
implemented with plain arithmetic. Results are never negative zero, and division by zero never
raises an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_DEKKER_SPLIT_FACTOR = 2**27 + 1
_MAX_EXACT_INTEGER = 2**53
_BIGINT_UPPER_BOUND = 2**63


def round_half_away(number: str, digits: int) -> Column:
    """Scale by ``10 ** digits``, round half away from zero and scale back. Used in tables."""
    scale = f"1e{digits}"
    scaled = f"(({number}) * {scale})"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5d"
    return expr(
        f"if({is_tie}, {scaled} + signum({scaled}) / 2, rint({scaled})) / {scale} + 0d"
    )


def round_half_even(number: str, digits: int) -> Column:
    """Round half to even, based on the double's exact binary value. Used in findings.

    Scaling can turn a near tie into an exact tie. Dekker's splitting recovers the rounding error of
    the product, and its sign shows which side of the tie the exact value is on.
    """
    scale = f"1e{digits}"
    value = f"({number})"
    scaled = f"({value} * {scale})"
    high = f"({value} * {_DEKKER_SPLIT_FACTOR}d - ({value} * {_DEKKER_SPLIT_FACTOR}d - {value}))"
    error = f"({high} * {scale} - {scaled}) + ({value} - {high}) * {scale}"
    return expr(f"""CASE
        WHEN abs({scaled}) >= {_MAX_EXACT_INTEGER}d THEN {value}
        WHEN abs({scaled} - rint({scaled})) = 0.5d
            THEN rint({scaled} + signum({error}) / 2) / {scale}
        ELSE rint({scaled}) / {scale}
    END + 0d""")


def ratio(numerator: str, denominator: str, digits: int | None = None) -> Column:
    """Divide, rounding half away from zero if ``digits`` is given; null for a zero denominator."""
    quotient = f"try_divide({numerator}, {denominator})"
    return expr(quotient) if digits is None else round_half_away(quotient, digits)


def per_100k(
    count: str, population: str = "population", digits: int | None = None
) -> Column:
    """Return the rate per 100,000 inhabitants, multiplying before dividing."""
    return ratio(f"({count}) * 1e5", population, digits)


def pct_change(first: str, last: str) -> Column:
    """Return the percentage change to one decimal place. A change from zero is reported as 0.0."""
    change = round_half_even(f"try_divide(({last}) - ({first}), {first}) * 100", 1)
    return when(expr(f"({first}) = 0"), 0.0).otherwise(change)


def rebase_to_100(value: str, base: str) -> Column:
    """Express the value as an index where ``base`` is 100; null for a zero base."""
    return expr(f"try_divide({value}, {base}) * 100")


def min_max_scale(value: str, low: str, high: str) -> Column:
    """Scale the value so that ``low`` maps to 0 and ``high`` to 1, or to 0 if they are equal."""
    return expr(
        f"(({value}) - ({low})) / if(({high}) = ({low}), 1d, ({high}) - ({low}))"
    )


def truncate_to_bigint(number: str) -> Column:
    """Truncate toward zero; null if the result overflows a bigint."""
    in_range = (
        f"({number}) >= -{_BIGINT_UPPER_BOUND}d AND ({number}) < {_BIGINT_UPPER_BOUND}d"
    )
    return expr(f"if({in_range}, try_cast({number} AS bigint), NULL)")

"""Test cell parsing, rounding and display formatting."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from wardlens.functions import numbers
from wardlens.functions.display import sentence
from wardlens.functions.spelling import normalize_label
from wardlens.sources.tables import local_table


def evaluate(spark, schema, rows, *columns):
    result = local_table(spark, rows, schema).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in result]


@pytest.fixture(scope="module")
def awkward_doubles():
    rng = random.Random(1)
    ties = [step / 2000 for step in range(-4000, 4000)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties[::5]
        for direction in (-math.inf, math.inf)
    ]
    return (
        ties
        + near_ties
        + [rng.uniform(-1, 1) * 10 ** rng.randint(0, 20) for _ in range(2000)]
    )


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_half_even_and_half_away_rounding(spark, awkward_doubles, digits):
    def round_half_away(number):
        return (
            float(Decimal(number * 10**digits).to_integral_value(ROUND_HALF_UP))
            / 10**digits
        )

    columns = numbers.round_half_even("x", digits), numbers.round_half_away("x", digits)
    rounded = evaluate(spark, "x double", zip(awkward_doubles), *columns)
    assert rounded == [
        (round(number, digits), round_half_away(number)) for number in awkward_doubles
    ]
    assert "-0.0" not in {str(number) for pair in rounded for number in pair}


def test_zero_and_null_operands(spark):
    rows = [(0.0, 5.0), (0.0, None), (None, 5.0), (8.0, 6.0)]
    columns = (
        numbers.pct_change("a", "b"),
        numbers.ratio("b", "a", 1),
        numbers.rebase_to_100("b", "a"),
    )
    assert evaluate(spark, "a double, b double", rows, *columns) == [
        (0.0, None, None),
        (0.0, None, None),
        (None, None, None),
        (-25.0, 0.8, 75.0),
    ]


def test_truncates_to_bigint_or_returns_null_on_overflow(spark):
    values = [14576612.5, -1.9, -(2.0**63), 2.0**63, 1e300]
    counts = evaluate(spark, "x double", zip(values), numbers.truncate_to_bigint("x"))
    assert counts == [14576612, -1, -(2**63), None, None]


def test_sentence_formats_numbers_and_propagates_nulls(spark):
    rows = [
        (2023, -1234567, 1.5),
        (2023, 2**62, 123456789.25),
        (2023, 0, 3.0),
        (2023, None, 1.0),
    ]
    text_col = sentence("{year}: {n:count} ({x:decimal}x)")
    assert evaluate(spark, "year int, n bigint, x double", rows, text_col) == [
        "2023: -1,234,567 (1.5x)",
        f"2023: {2**62:,} (123456789.25x)",
        "2023: 0 (3.0x)",
        None,
    ]


def test_spelling_variants_normalize_to_same_label(spark):
    variants = [
        "Großmühl",
        "GROSSMUEHL",
        "Großmu\u0308hl",
        " großmühl  12)",
        "Großmühl 1) 2)",
    ]
    normalized = evaluate(
        spark, "label string", zip(variants), normalize_label("label")
    )
    assert normalized == ["grossmuehl"] * 4 + ["grossmuehl 1)"]

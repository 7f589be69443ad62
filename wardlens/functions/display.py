"""Number formatting for display text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

_FORMAT_TEMPLATES = {
    "": "string({})",
    "count": "format_number({}, 0)",
    "decimal": "format_number({}, '0.0##')",
}


def sentence(template: str) -> Column:
    """Render a template's ``{column}`` placeholders for each row; null if any value is null.

    ``{column:count}`` adds comma thousands separators. ``{column:decimal}`` formats an already
    rounded number with as few decimal places as possible (at least one), and never in scientific
    notation.
    """
    parts = []
    for literal_text, column, format_spec, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if column:
            parts.append(expr(_FORMAT_TEMPLATES[format_spec].format(column)))
    return concat(*parts)

"""Normalization of label spelling variants to a canonical form."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from wardlens.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard ASCII transliterations of the German umlauts and sharp s.
_ASCII_TRANSLITERATIONS = str.maketrans({"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"})
_FOOTNOTE_PATTERN = r" [0-9]+\)\Z"


def _normalize_texts(texts: pd.Series) -> pd.Series:
    transliterated = (
        texts.str.normalize("NFC").str.lower().str.translate(_ASCII_TRANSLITERATIONS)
    )
    return transliterated.str.replace(_FOOTNOTE_PATTERN, "", regex=True).str.strip(" ")


def normalize_label(label: str | Column) -> Column:
    """Lowercase a label, transliterate umlauts, drop a trailing footnote marker and trim spaces.

    Spark has no Unicode normalization, so this uses a pandas UDF: apply it to distinct labels.
    """
    return pandas_udf(_normalize_texts, "string")(label)

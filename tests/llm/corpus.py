"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlens.sources.tables import local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    anchor component_id copies doc fingerprint first hash ids kept key labels length line lines
    log_weight n_lines n_words number numbers offset piece place position rank region
    removed_lines salt salts sample_key samples score sequence_id spans start total weight words
""".split()

SYLLABLES = "ba de ki lo mu na ré si tö vu wa xe yo zi".split()
FUNCTION_WORDS = "the of and to in a is".split()


def documents(spark, texts, lang="en") -> DataFrame:
    """Build a documents DataFrame from texts (ids start at 0) or from (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (i, text, lang, None, None if text is None else len(text)) for i, text in pairs
    ]
    return local_table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to repeat, mixed with frequent function words."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def load_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}

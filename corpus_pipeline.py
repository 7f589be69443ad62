"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and is written as Parquet before the next
starts. All but the last return the columns of ``documents``; other input columns are dropped. Null
texts are treated as empty, null or duplicate ids follow the rules in ``wardlens.llm.documents``,
and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from wardlens.llm import covering, importance, lines, packing, repeats, tokenizing
from wardlens.llm.documents import read_table, stage
from wardlens.llm.queries import PACKING_VOCABULARY
from wardlens.runtime.scratch import IterationScratch
from wardlens.runtime.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to catch passages of over 50 words, even if the words are short.
MIN_PASSAGE_BYTES = 200


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling. Documents without text are never selected."""
    sampled_df = importance.importance_resample(
        docs, read_table(spark, sf_dir, "labels")
    )
    return sampled_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank."""
    return _with_updated_length(lines.drop_repeated_lines(docs), "removed_lines")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (4-word shingle SimHash, Hamming distance <= 4)."""
    return covering.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, radius=4
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a long repeated passage, and drop documents left blank."""
    spans_df = repeats.with_repeated_spans(docs, MIN_PASSAGE_BYTES)
    return _with_updated_length(repeats.remove_spans(spans_df), "spans")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece's ``ids`` a position in a 2048-token sequence."""
    pieces = tokenizing.tokenize_to_pieces(
        docs, tokenizing.vocabulary_path(PACKING_VOCABULARY)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, deleting each scratch table after use."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = IterationScratch()
    for _, transform in STAGES:
        with scratch.step():
            docs = stage(transform(spark, docs, sf_dir))
    return docs


def _with_updated_length(docs: DataFrame, removed_col: str) -> DataFrame:
    is_changed = size(removed_col) > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    filtered_df = docs.filter(~(is_changed & lines.is_blank(col("text"))))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session("corpus-pipeline"), data_dir).write.parquet(output_dir)

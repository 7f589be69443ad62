"""Queries that run each corpus operator with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    sort_array,
)

from wardlens.llm import (
    covering,
    divergence,
    importance,
    licenses,
    lines,
    packing,
    repeats,
    segmentation,
    simhash,
    tokenizing,
    warc,
)
from wardlens.llm.documents import repartition_for_write, read_table, text_or_empty
from wardlens.runtime.scratch import scratch_folder
from wardlens.runtime.sizing import output_file_count

PACKING_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS error
FROM referring
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality-based resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sampled = importance.importance_resample(docs, labels)
    return sampled.select("doc_id", "kept", "n_features", "log_weight", "sample_key")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, and its highest template coverage.

    The base columns only consider the names of the four most common licences.
    """

    def format_labels(findings_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{findings_col}.label")), ",")

    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] == "common name"
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        coalesce(array_max("findings.coverage"), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 2048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenizing.tokenize_to_pieces(
        docs, tokenizing.vocabulary_path(PACKING_VOCABULARY)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents")
    span_stats = repeats.with_repeated_spans(docs).select(
        "doc_id",
        "text",
        "spans",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        size("spans").cast("long").alias("n_spans"),
    )
    digests = repeats.with_kept_bytes(span_stats).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )
    return repartition_for_write(digests, output_file_count(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    deduplicated = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language profile and filter result."""
    docs = read_table(spark, data_dir, "documents")
    return divergence.apply_quality_rules(
        docs, divergence.fit_language_profiles(docs)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "character_distance",
        "word_distance",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a scratch directory, read them back and list the captures."""
    archive_dir = f"{scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.list_captures(warc.read_archives(spark, archive_dir))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations of each document, one per row, with their scores."""
    docs = read_table(spark, data_dir, "documents")
    model_path = tokenizing.vocabulary_path(SENTENCEPIECE_MODEL)
    samples = segmentation.sample_segmentations(docs, model_path).select(
        "doc_id", "is_lossless", posexplode_outer("samples").alias("sample", "drawn")
    )
    n_pieces = size("drawn.ids").cast("long").alias("n_pieces")
    return samples.select("doc_id", "sample", n_pieces, "drawn.*", "is_lossless")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-gram word SimHash and connected component (Hamming distance <= 4)."""
    clusters = covering.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    fingerprint = simhash.to_hex(col("fingerprint")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id")

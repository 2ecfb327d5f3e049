"""Queries that apply the corpus operators to the Parquet tables in a data directory.

Input tables: documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), benchmark (item_id, text),
conversations (conv_id, turn, role, text) and embeddings (vec_id, embedding, label).
Each query configures its Spark session with `limit_arrow_batches`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import pii_rules, secret_scan
from emberline.llm.chat_rotation import rotate_perspectives, with_token_masks
from emberline.llm.decontamination import find_contamination
from emberline.llm.embedding_dedup import find_near_duplicate_vectors
from emberline.llm.filter_audit import audit_filters, standard_filters
from emberline.llm.frames import (
    broadcast_if_small,
    limit_arrow_batches,
    unique_column_name,
)
from emberline.llm.jaccard_join import find_near_duplicate_groups
from emberline.llm.labels import resolve_labels
from emberline.llm.line_dedup import delete_repeated_runs
from emberline.llm.lm_scoring import cross_entropy_difference
from emberline.llm.packing import pack_pieces, tokenize_into_pieces
from emberline.llm.parity_sketch import JaccardSettings
from emberline.llm.pii import PiiDetector, detect_pii
from emberline.llm.pii_examples import generate_pii_examples
from emberline.llm.quality_rules import evaluate_documents
from emberline.llm.secret_examples import generate_secret_examples
from emberline.llm.secret_scan import SecretTagger, detect_secrets
from emberline.llm.site_quality import site_quality
from emberline.llm.source_divergence import source_divergence
from emberline.llm.spans import format_spans
from emberline.llm.tokenization import tokenizer_path
from emberline.operators.layout import repartition_if_small
from emberline.sources.tables import read_table
from emberline.support.workspace import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def load_format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels that rate documents on format quality alone."""
    return resolve_labels(_load_table(spark, data_dir, "labels"), F.col("quality") == 1)


def load_training_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quality labels that also mark toxic documents as bad."""
    return resolve_labels(
        _load_table(spark, data_dir, "labels"),
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching items."""
    contamination_df = find_contamination(
        _load_documents(spark, data_dir), _load_table(spark, data_dir, "benchmark")
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from each speaker's perspective, with token ids and a loss mask."""
    examples = rotate_perspectives(
        _load_table(spark, data_dir, "conversations"), speaker="role"
    )
    return with_token_masks(examples, tokenizer_path(CHAT_TOKENIZER))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the isolation forest."""
    evaluated_df = evaluate_documents(
        _load_documents(spark, data_dir), load_format_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), JaccardSettings(shingle_words=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans detected in each document."""
    docs = _load_documents(spark, data_dir)
    return _build_span_report(
        detect_secrets(docs, SecretTagger.fit(generate_secret_examples(docs))),
        secret_scan.RULE_KINDS,
    )


def target_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under the target model minus that under the full-corpus model.

    The target model is fitted on the documents labelled as suitable for training.
    """
    target_ids = materialize(
        load_training_quality_labels(spark, data_dir).filter("good").select("doc_id"),
        "target-ids",
    )
    flag_col = unique_column_name("in_target")
    docs = _load_documents(spark, data_dir).join(
        broadcast_if_small(target_ids).withColumn(flag_col, F.lit(True)),
        "doc_id",
        "left",
    )
    return cross_entropy_difference(docs, F.col(flag_col)).drop("digest")


def quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is suitable for training, using source as host and lang as path."""
    docs = _load_documents(spark, data_dir)
    return site_quality(
        docs,
        load_training_quality_labels(spark, data_dir),
        docs["source"],
        docs["lang"],
    ).drop("digest")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus from each document, and report the deleted line numbers."""
    docs = _load_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_runs(docs, deleted_column="deleted_lines").withColumn(
        "n_deleted", F.size("deleted_lines")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans detected in each document."""
    docs = _load_documents(spark, data_dir)
    return _build_span_report(
        detect_pii(docs, PiiDetector.fit(generate_pii_examples(docs))),
        pii_rules.RULE_KINDS,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    docs = _load_documents(spark, data_dir)
    pieces = (
        tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces).drop("digest")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term distribution divergence between same-language sources, and each one's most distinctive terms."""
    return source_divergence(_load_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the four standard filters and exact deduplication remove per source, for all 120 orderings."""
    docs = _load_documents(spark, data_dir)
    return audit_filters(
        docs,
        standard_filters(docs["text"]),
        docs["source"],
        _load_table(spark, data_dir, "labels"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component, linking same-label vectors at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(_load_table(spark, data_dir, "embeddings"))


def _load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_table(spark, data_dir, table_name)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(_load_table(spark, data_dir, "documents"))


def _build_span_report(
    detections_df: DataFrame, rule_kinds: Sequence[str]
) -> DataFrame:
    """Summarize rule-based matches as per-kind counts and a SHA-256 digest, and format all spans as a string."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections_df.select(
        "doc_id",
        *map(count_matches, rule_kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )

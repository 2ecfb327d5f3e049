"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, data_dir) and receives the previous stage's full output, read back from
Parquet. All but the last preserve the schema of the documents table. `data_dir` contains the documents, labels and
benchmark tables. Every stage accepts empty input, and extra columns are preserved until packing. Texts are never
truncated, and the session is configured for long texts with `limit_arrow_batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.decontamination import drop_contaminated
from emberline.llm.frames import limit_arrow_batches, unique_column_name
from emberline.llm.jaccard_join import drop_near_duplicates
from emberline.llm.line_dedup import delete_repeated_runs
from emberline.llm.packing import pack_documents
from emberline.llm.quality_rules import RuleSettings, drop_rejected
from emberline.llm.queries import PACKING_TOKENIZER, load_format_labels
from emberline.llm.tokenization import tokenizer_path
from emberline.sources.tables import read_table
from emberline.support.workspace import job_scope, new_work_folder_path, write_and_read


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    limit_arrow_batches(spark)
    return drop_rejected(docs, load_format_labels(spark, data_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left below the minimum word count.

    Unaffected texts, including null and empty ones, pass through unchanged. n_chars is updated for shortened texts.
    """
    deleted_column = unique_column_name("deleted")
    deduped_df = delete_repeated_runs(docs, deleted_column=deleted_column)
    is_modified = F.size(deleted_column) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    is_long_enough = F.regexp_count("text", F.lit(r"\S+")) >= RuleSettings.min_words
    return deduped_df.filter(~is_modified | is_long_enough).drop(deleted_column)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents that share 80% of their five-word shingles are clustered transitively. Duplicate rows are reduced to
    one. Null texts and texts without words never match another document.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its offset in a 4,096-token sequence.

    A null or empty text yields one piece containing only the end token. A text longer than a sequence is split into
    several pieces. Use `emberline.llm.packing.assemble_sequences` to concatenate the pieces into sequences.
    """
    limit_arrow_batches(spark)
    packed_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", reject_junk),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`. Only the last stage's output is retained after the run."""
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    output_dir = new_work_folder_path(spark, last_name)
    with job_scope(spark, "corpus-stages") as staging_dir:
        for name, stage in filter_stages:
            docs = write_and_read(stage(spark, docs, data_dir), f"{staging_dir}/{name}")
        return write_and_read(last_stage(spark, docs, data_dir), output_dir)

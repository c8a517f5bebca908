"""Queries that run each corpus operator with default settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.bpe import tokenizer_path
from leadledger.llm.decontamination import find_contamination
from leadledger.llm.line_quality import score_documents, train_line_model
from leadledger.llm.near_duplicates import group_near_duplicates
from leadledger.llm.packing import pack_examples
from leadledger.llm.quality_rules import evaluate_quality
from leadledger.llm.repeats import remove_repeats
from leadledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from leadledger.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_line_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the highest-coverage item."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    best_match = F.get(
        F.filter("leaks", lambda leak: leak["coverage"] == F.col("coverage")), 0
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        "coverage",
        best_match["item_id"].alias("item_id"),
        F.size("leaks").cast("long").alias("n_items"),
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 2048,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    return pack_examples(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents")).drop(
        "n_lines", "row_hash"
    )

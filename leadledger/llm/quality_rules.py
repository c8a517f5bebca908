"""Filter out documents whose statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import segment_sums
from leadledger.llm.robust import chi_square_quantile, with_robust_distance
from leadledger.llm.tasks import map_texts, materialize, utf8
from leadledger.llm.words import Lines, Words
from leadledger.operators.frames import join_many_to_one

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_CONTINUATION_BYTES = range(0x80, 0xC0)
# Feature -> (SQL transform to approximate normality, standard deviation floor). Length is included
# because repetition increases with it. Its high floor keeps long texts from becoming outliers.
_FEATURES = {
    "log_words": ("ln(n_words)", 1.5),
    "log_word_length": ("ln(word_chars / n_words)", 0.08),
    "root_symbol_rate": ("sqrt(n_symbols / n_words)", 0.08),
    "root_repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "root_repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents.

    Attributes:
        min_words, max_repeated_percent: Fixed rules, applied before outlier detection.
        support: Fraction of each group used to estimate its mean and covariance.
        tail: Tail probability rejected as outliers under a normal distribution. It is very small
            because real text has heavier tails, e.g. short documents that repeat a line.
        min_group: Sources with fewer documents in a language are pooled within that language.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    support: float = 0.75
    tail: float = 1e-9
    min_group: int = 30


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Apply the fixed rules, then flag multivariate outliers per language and source.

    Estimates are computed over all documents that pass the fixed rules. Only the statistics are
    shuffled, never the text.

    Null texts and texts with no words fail the fixed rules. A null language or source is treated
    as a regular group value. Input is not deduplicated: each row produces one output row, and
    duplicates count separately in the estimates.

    Returns:
        ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept``, the squared ``distance`` (null
        if the fixed rules failed) and ``row_hash``, which distinguishes rows with the same id.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(language_column).cast("string").alias("language"),
        F.col(source_column).cast("string").alias("source"),
        _row_hash(text_column, language_column, source_column).alias("row_hash"),
        utf8(text_column),
    )
    raw_stats = map_texts(
        texts, measure, ", ".join(f"{name} long" for name in STATISTICS)
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    statistics = materialize(
        raw_stats.withColumn("base_failed", too_short | too_repetitive), "statistics"
    )

    passed = _with_peer_group(statistics.filter(~F.col("base_failed")), rules.min_group)
    vectors = passed.withColumns(
        {name: F.expr(sql) for name, (sql, _) in _FEATURES.items()}
    )
    std_floors = {name: floor for name, (_, floor) in _FEATURES.items()}
    scored = with_robust_distance(
        materialize(vectors, "vectors"), "peers", std_floors, rules.support
    )
    scored = scored.unionByName(
        statistics.filter("base_failed"), allowMissingColumns=True
    )
    is_inlier = F.col("distance") <= chi_square_quantile(1 - rules.tail, len(_FEATURES))
    is_accepted = (~F.col("base_failed") & is_inlier).alias("kept")
    return scored.select(
        "doc_id", *STATISTICS, "base_failed", is_accepted, "distance", "row_hash"
    )


def drop_rejected(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows accepted by ``evaluate_quality``, preserving all columns.

    Rows that share an id, including a null id, are each evaluated on their own text, language and
    source. The text is shuffled once, for the anti join against the rejected rows.
    """
    results = evaluate_quality(documents, rules)
    rejected = results.filter(~F.col("kept")).select("doc_id", "row_hash").distinct()
    same_id = documents["doc_id"].eqNullSafe(rejected["doc_id"])
    same_content = _row_hash("text", "lang", "source") == rejected["row_hash"]
    return documents.join(rejected, same_id & same_content, "left_anti")


def measure(texts: pa.Array) -> dict[str, object]:
    """Compute the ``STATISTICS`` for each text in a batch."""
    words = Words(texts)
    lines = Lines(words)
    continuation_counts = words.count_bytes(_CONTINUATION_BYTES, words.offsets)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.sizes, words.offsets) - continuation_counts,
        "n_symbols": words.count_bytes(SYMBOLS, words.offsets),
        "n_dup_lines": segment_sums(lines.is_repeat, lines.offsets),
        "n_repeat_words": segment_sums(words.in_repeated_triple(), words.offsets),
        "n_lines": lines.counts,
    }


def _row_hash(text_column: str, language_column: str, source_column: str) -> Column:
    """Hash the quality check's input columns. JSON preserves null positions, which hashes ignore."""
    group_key = F.array(
        F.col(language_column).cast("string"), F.col(source_column).cast("string")
    )
    return F.xxhash64(F.to_json(group_key), text_column)


def _with_peer_group(statistics: DataFrame, min_group_size: int) -> DataFrame:
    """Add the ``peers`` group key: language and source, or language alone for small sources."""
    keyed = statistics.withColumn("peers", F.to_json(F.array("language", "source")))
    group_sizes = materialize(keyed.groupBy("peers").count(), "group-sizes")
    pooled_key = F.when(F.col("count") < min_group_size, F.to_json(F.array("language")))
    with_sizes = join_many_to_one(keyed, group_sizes, "peers")
    return with_sizes.withColumn("peers", pooled_key.otherwise(F.col("peers"))).drop(
        "count"
    )

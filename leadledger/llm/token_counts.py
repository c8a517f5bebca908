"""Count document tokens to budget a training run and find texts that need truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.bpe import ENCODER_BATCH_BYTES, encoder_for, broadcast_tokenizer
from leadledger.llm.tasks import map_texts, utf8


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the BPE tokens in each document, in one scan and without a shuffle.

    No BOS or EOS token is added, and texts are never truncated. A special token such as
    ``<|endoftext|>`` inside a text counts as one token. Null and empty texts have zero tokens.
    Each input row produces one output row, so null and duplicate IDs pass through.

    Args:
        tokenizer_file: A BPE tokenizer in the JSON format of the ``tokenizers`` library.

    Returns:
        ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = documents.select(F.col(id_column).alias("doc_id"), utf8(text_column))
    return map_texts(
        texts.withColumn("n_bytes", F.length("text").cast("long")),
        lambda batch: {"n_tokens": encoder_for(tokenizer.value).count(batch)},
        "n_tokens long",
        ENCODER_BATCH_BYTES,
    )

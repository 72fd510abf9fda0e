"""Exact token counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from growthlens.llm.frames import with_arrow_column
from growthlens.llm.segments import BATCH_BYTES
from growthlens.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add an `n_tokens` column with the untruncated token count of each `text`.

    An Arrow UDF splits the texts at boundaries that no token crosses, encodes the segments in
    batches of `batch_bytes` regardless of text length, and returns only the counts.
    No shuffle is required.

    Rows are counted independently, so null ids, duplicate rows and empty tables pass through. Null and
    empty texts have zero tokens. An existing `n_tokens` column is overwritten; all others are preserved.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.count(texts, batch_bytes))

    return with_arrow_column(docs, "n_tokens", count_batch, "text", "long")

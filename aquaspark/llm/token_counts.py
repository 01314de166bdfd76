"""Token counts of whole texts, huge ones in overlapping windows that are spliced together.

A text longer than a window is encoded window by window, each overlapping the next, and every
token's offset is kept. Two neighbours are joined at a boundary inside their overlap that both have
and that no token could cross: a space with a letter or digit after it always starts a new piece of
the split pattern, and some bytes beyond ASCII never meet inside a token. So tokens on one side can't depend
on the other side, and the sum equals the count of the whole text. Neighbours without such a common
boundary are encoded again with a wider overlap, and at last as one window of twice the size, so the
time stays in proportion to the text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aquaspark.llm.tokens import encoder

WINDOW_CHARS = 32_768
OVERLAP_CHARS = 256
TOKEN_LIMIT = 512


def count_tokens(tool, text: str, window: int = WINDOW_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text of any length; only two windows' tokens are held at a time."""
    if len(text) <= window or not tool.splices:
        return len(tool.encode(text))

    def opened(start: int, end: int, byte: int):
        """The window's number of tokens, those before which it can be cut and their offsets in the text."""
        ids = tool.encode(text[start:end])
        at = np.flatnonzero(tool.stands_alone(ids))
        return len(ids), at, byte + tool.offsets(ids)[at]

    total, start, byte, end = 0, 0, 0, window
    size, tokens, offsets = opened(start, end, byte)
    first = 0  # token of the window from which on it counts
    while end < len(text):
        shared = overlap
        while True:
            next_start = max(start, end - shared)
            next_byte = byte + len(text[start:next_start].encode("utf-8", "surrogatepass"))
            next_end = min(len(text), end + window)
            next_size, next_tokens, next_offsets = opened(next_start, next_end, next_byte)
            # the last word may go on beyond the window, so its own start is the last that counts
            common = np.intersect1d(offsets[tokens >= first], next_offsets[next_offsets > next_byte])
            if len(common) or next_start == start:
                break
            shared *= 4
        if len(common):
            cut = common[0]
            total += int(tokens[np.searchsorted(offsets, cut)]) - first
            first = int(next_tokens[np.searchsorted(next_offsets, cut)])
        else:  # the wider window begins where this one does and replaces it
            window *= 2
        start, byte, end = next_start, next_byte, next_end
        size, tokens, offsets = next_size, next_tokens, next_offsets
    return total + size - first


def token_counts(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, window: int = WINDOW_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents(doc_id, text)``.

    A null text counts as an empty one (0 bytes, 0 tokens). Repeated rows each get their row; a
    null doc_id stays null. ``over_limit`` is true above ``limit`` tokens. An empty table gives an
    empty result.
    """
    def count(batches):
        tool = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64()),
                    pa.array([count_tokens(tool, t, window, overlap) for t in texts], pa.int64()),
                ], ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents exceed a 512-token context, and by how much."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)

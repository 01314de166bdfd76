"""Packed training sequences as binary id matrices, ready to be memory-mapped by a trainer.

Every task tokenises its own documents and packs them in blocks, so no text or id is shuffled.
A block is packed largest piece first, each piece into the tightest row that still takes it; a
segment tree over the free room of the open rows finds that row.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from aquaspark.llm.packing import SEPARATOR_ID, SEQUENCE_TOKENS, cuts
from aquaspark.llm.tokens import encoder

#: Ids held and packed together by a task (8 MB).
BLOCK_IDS = 2_000_000

ROWS = pa.schema([
    ("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ("cu_seqlens", pa.list_(pa.int32())), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
])
ROWS_SQL = ("sequence_id long, n_tokens int, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, "
            "input_ids binary, position_ids binary")


class RoomTree:
    """Segment tree over room 0..capacity that counts open rows; finds the least room of a given size or more."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, size: int) -> int | None:
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:  # climb until a right neighbour has an open row, then go down its left side
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def fit_rows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers by best-fit-decreasing."""
    tree, open_rows, rows = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room = tree.least(sizes[item])
        if room is None:
            room, row = capacity, len(rows)
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(item)
        if rest := room - sizes[item]:
            open_rows[rest].append(row)
            tree.add(rest, 1)
    return rows


def token_matrices(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID,
                   block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per sequence over every row of ``documents(doc_id, text)``.

    ``input_ids`` is a matrix row of ``capacity`` little-endian uint32 ids, zero beyond ``n_tokens``;
    ``position_ids`` (uint32) restarts at 0 for each piece; ``cu_seqlens`` holds where pieces start,
    and the end; ``doc_ids`` and ``starts`` say which ids of which document each piece holds. Documents
    longer than a sequence are cut without loss. A null or empty text is its separator alone,
    repeated rows are packed each, and an empty table gives no row.
    """
    def pack(batches):
        tool, made, held, held_ids = encoder(tokenizer), [TaskContext.get().partitionId() << 33], [], 0

        def rows(block):
            out = []
            for row in fit_rows([len(ids) for _, _, ids in block], capacity):
                some = [block[i] for i in row]
                ends = np.cumsum([0, *(len(ids) for _, _, ids in some)])
                ids, positions = np.zeros(capacity, "<u4"), np.zeros(capacity, "<u4")
                for (_, _, own), a, b in zip(some, ends, ends[1:]):
                    ids[a:b], positions[a:b] = own, np.arange(b - a)
                out.append((made[0], int(ends[-1]), [d for d, _, _ in some], [s for _, s, _ in some], ends.tolist(),
                            ids.tobytes(), positions.tobytes()))
                made[0] += 1
                if len(out) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), ROWS)], schema=ROWS)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), ROWS)], schema=ROWS)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(tool.encode(text or ""), separator).astype("<u4")
                    at_ids = cuts(len(ids), capacity)
                    held += [(doc, a, ids[a:b]) for a, b in zip(at_ids, at_ids[1:])]
                    held_ids += len(ids)
                    if held_ids >= block_ids:
                        yield from rows(held)
                        held, held_ids = [], 0
        yield from rows(held)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, ROWS_SQL)


def document_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Packed 1,024-token id matrices of all documents."""
    return token_matrices(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

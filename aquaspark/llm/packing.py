"""Packing documents into as few fixed-length training sequences as possible.

Each document's ids end with a separator id. Only a document longer than a sequence is cut; its
first piece is the short one, so all its others fill a sequence exactly. Pieces are dealt by hash
into groups of bounded size, and each group is packed by best fit and then by local search:
underfull sequences exchange one piece for one, two for one, or move a piece, whenever that
raises the sum of squared fills, until sequences come out empty.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aquaspark.llm.staging import staged
from aquaspark.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2

#: Pieces packed together in one task; a group leaves at most a few sequences underfull.
GROUP_PIECES = 40_000

#: The search ends when so many sequences in a row could not be emptied.
PATIENCE = 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cuts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``length`` ids start, and its end."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> DataFrame:
    """One row per piece of each row of ``documents(doc_id, text)``; a null text is empty, so only the separator remains."""
    def cut(batches):
        tool = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(tool.encode(text or ""), separator).astype("<u4")
                    at_ids = cuts(len(ids), capacity)
                    rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(at_ids, at_ids[1:]))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)
                ], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: largest items first, each into the fullest bin that still takes it."""
    bins, by_room, rooms = [], defaultdict(list), 0  # rooms: bit r is set while a bin has exactly r left
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def _best_exchange(giver: list[int], taker: list[int], sizes: list[int], room: int, least: int):
    """Items to give and take back so that the taker gains most, at least ``least`` and at most ``room``."""
    best, found = least - 1, None
    give = [((i,), sizes[i]) for i in giver]
    give += [((i, j), sizes[i] + sizes[j]) for n, i in enumerate(giver) for j in giver[n + 1 :]]
    back = [((), 0)] + [((i,), sizes[i]) for i in taker]
    for out, x in give:
        for into, y in back:
            if best < x - y <= room:
                best, found = x - y, (out, into)
                if best == room:
                    return found
    for into_two, y in (((i, j), sizes[i] + sizes[j]) for n, i in enumerate(taker) for j in taker[n + 1 :]):
        for i in giver:
            if best < sizes[i] - y <= room:
                best, found = sizes[i] - y, ((i,), into_two)
    return found


def local_search(bins: list[list[int]], sizes: list[int], capacity: int, patience: int = PATIENCE) -> list[list[int]]:
    """Empty the least filled bins into the room of the others, until the lower bound is met or ``patience`` bins in a row resist.

    Every exchange raises the sum of squared fills, so the search ends.
    """
    fill = [sum(sizes[i] for i in b) for b in bins]
    needed, left = -(-sum(fill) // capacity), sum(f > 0 for f in fill)
    under = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: fill[b])
    resisted = 0
    for giver in under:
        if left <= needed or resisted == patience:
            break
        resisted += 1
        for taker in reversed(under):
            room = capacity - fill[taker]
            while fill[giver] and room and taker != giver and fill[taker]:
                # moving x from a bin of fill f to one of fill g raises the squares when g + x > f
                swap = _best_exchange(bins[giver], bins[taker], sizes, room, max(1, fill[giver] - fill[taker] + 1))
                if not swap:
                    break
                out, into = swap
                bins[giver] = [i for i in bins[giver] if i not in out] + [*into]
                bins[taker] = [i for i in bins[taker] if i not in into] + [*out]
                gain = sum(sizes[i] for i in out) - sum(sizes[i] for i in into)
                fill[giver], fill[taker], room = fill[giver] - gain, fill[taker] + gain, room - gain
            if not fill[giver]:
                left, resisted = left - 1, 0
                break
    return [b for b in bins if b]


def pack_pieces(cut: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add (sequence_id, offset) to rows with a ``length`` of 1 to ``capacity``; equal rows are packed each on their own."""
    groups = max(1, math.ceil(cut.count() / group_pieces))

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sizes = rows["length"].to_pylist()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for n, items in enumerate(local_search(best_fit(sizes, capacity), sizes, capacity)):
            sequence[items] = (key[0].as_py() << 32) + n
            offset[items] = np.cumsum([0, *(sizes[i] for i in items[:-1])])
        return rows.drop_columns("pack_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return (cut.withColumn("pack_group", F.pmod(F.xxhash64(*cut.columns), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long"))


def packed_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                     separator: int = SEPARATOR_ID) -> DataFrame:
    """Place of every piece of every document: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    An empty table gives an empty result; a null or empty text is a piece of one id; repeated rows
    are packed once each; a null doc_id stays null.
    """
    return pack_pieces(staged(pieces(documents, tokenizer, capacity, separator), "pieces"), capacity)


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Plan of the 1,024-token training sequences over all documents."""
    return packed_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""Benchmark passages inside documents, also when a few characters were changed.

Benchmark items are cut into overlapping segments. A copy of a segment with at most ``k`` edits
still shares at least ``length + 1 - q - k * q`` of its q-grams, and they lie on nearly the same
diagonal (place in the document minus place in the segment). Each document's shared q-grams are
therefore counted in overlapping diagonal bands, and only regions that reach the bound are aligned
with the segment inside their band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

Q = 12
SEGMENT_BYTES = 120
#: One edit is allowed for so many bytes of a segment.
BYTES_PER_EDIT = 15
#: Shorter items match without any edit only, and those shorter than a q-gram never.
EDITED_BYTES = 50
#: Pairs of equal q-grams listed at once; very repetitive text has many.
PAIRS = 2_000_000
#: Benchmark text held by a task at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 2_000_000
#: Documents are searched in windows of this many bytes.
WINDOW_BYTES = 1 << 20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_FILTER_BITS = 22


def plain(text: str | None) -> bytes:
    """Text in lower case (A-Z) with single spaces."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def gram_codes(data: bytes, q: int = Q) -> np.ndarray:
    """A 64-bit code for each q-gram (8 <= q <= 16)."""
    n = max(0, len(data) - q + 1)
    head = np.ndarray((n,), "<u8", data, 0, (1,)) if n else np.zeros(0, "<u8")
    tail = np.ndarray((n,), "<u8", data, q - 8, (1,)) if n else head
    return head * _MIX[0] + tail * _MIX[1]


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * _MIX[0]) >> np.uint64(64 - _FILTER_BITS)


@dataclass
class Segments:
    """Segments of benchmark items with the index of their q-grams."""

    items: list[int | None]
    texts: list[bytes]
    starts: list[int]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]], size: int = SEGMENT_BYTES) -> Segments:
        out = cls([], [], [])
        for item, text in rows:
            data = plain(text)
            if len(data) < Q:
                continue
            last = max(0, len(data) - size)
            for start in [*range(0, last, size // 2), last]:
                out.items.append(item)
                out.texts.append(data[start : start + size])
                out.starts.append(start)
        return out

    def index(self, q: int = Q) -> Segments:
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.where(sizes < EDITED_BYTES, 0, np.minimum(sizes // BYTES_PER_EDIT, (sizes - q) // q))
        self.needed = sizes + 1 - q - q * self.edits
        codes = [gram_codes(t, q) for t in self.texts]
        every = np.concatenate(codes) if codes else np.zeros(0, "<u8")
        order = np.argsort(every, kind="stable")
        self.codes = every[order]
        self.segment = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.codes)] = True
        return self


def banded_edits(segment: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """(edits, end) of the best place for the segment in the region, if it takes at most ``most`` edits.

    Row i holds the costs of the segment's first i bytes ending at the region's bytes i to i + band.
    """
    band = max(1, len(region) - len(segment) + most + 1)
    text = np.frombuffer(region, np.uint8)
    text = np.concatenate([text, np.full(max(0, len(segment) + band - len(text)), 0, np.uint8)])
    steps, cost = np.arange(band), np.zeros(band, np.int64)
    for i, byte in enumerate(segment):
        skipped = np.append(cost[1:], most + 1) + 1
        cost = np.minimum(cost + (text[i : i + band] != byte), skipped)
        cost = np.minimum.accumulate(cost - steps) + steps
        if cost.min() > most:
            return None
    best = int(cost.argmin())
    return int(cost[best]), min(len(region), len(segment) + best)


def band_counts(at: np.ndarray, low: np.ndarray, often: np.ndarray, known: Segments) -> list[tuple[int, int]]:
    """(segment and band, shared q-grams), most first, of the text's q-grams ``at`` with their postings from ``low`` on."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    parts = [0, *np.searchsorted(np.cumsum(often), np.arange(PAIRS, often.sum(), PAIRS), "right"), len(at)]
    for a, b in zip(parts, parts[1:]):
        some, times = at[a:b], often[a:b]
        posting = np.repeat(low[a:b] - np.cumsum(times) + times, times) + np.arange(times.sum())
        segment, diagonal = known.segment[posting], np.repeat(some, times) - known.place[posting] + SEGMENT_BYTES
        band = diagonal // (known.edits[segment] + 1)  # a band is two steps wide, so k edits can't leave every band
        more, number = np.unique(np.concatenate([segment, segment]) * (1 << 32) + np.concatenate([band, band + 1]), return_counts=True)
        keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, number]), len(keys)).astype(np.int64)
    return sorted(zip(keys.tolist(), counts.tolist()), key=lambda x: -x[1])


def leaks(data: bytes, known: Segments) -> dict[int | None, tuple[int, int, int]]:
    """(start, end, edits) in plain text for each benchmark item of which a segment lies in the document."""
    found: dict[int | None, tuple[int, int, int]] = {}
    overlap = 2 * SEGMENT_BYTES
    for offset in range(0, max(1, len(data) - overlap), WINDOW_BYTES):
        window = data[offset : offset + WINDOW_BYTES + overlap]
        codes = gram_codes(window)
        at = np.flatnonzero(known.filter[_slot(codes)])
        if not len(at):
            continue
        low, high = np.searchsorted(known.codes, codes[at]), np.searchsorted(known.codes, codes[at], "right")
        for key, count in band_counts(at, low, high - low, known):
            n, band_at = key >> 32, key & 0xFFFFFFFF
            if count < known.needed[n]:
                continue
            k = int(known.edits[n])
            start = max(0, (band_at - 1) * (k + 1) - SEGMENT_BYTES - k)
            region = window[start : (band_at + 1) * (k + 1) - SEGMENT_BYTES + len(known.texts[n]) + k]
            hit = (0, region.find(known.texts[n]) + len(known.texts[n])) if known.texts[n] in region else banded_edits(known.texts[n], region, k)
            if hit:
                end = offset + start + hit[1]
                a, b, edits = found.get(known.items[n], (end, end, hit[0]))
                found[known.items[n]] = (min(a, max(0, end - len(known.texts[n]))), max(b, end), max(edits, hit[0]))
    return found


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each benchmark item found in each row of ``documents(doc_id, text)``.

    Places are in the document's plain text (lower case, single spaces). Null and empty texts, and
    items under 12 bytes, match nothing; items under 50 bytes match unchanged only. Repeated documents or items each report theirs once per
    document row; an empty benchmark gives no row. A benchmark above ``block_bytes`` is searched in
    blocks, so what a task holds is bounded.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        known = Segments.of([(r[0], r[1]) for r in own.collect()])

        def search(batches, known=known):
            index = known.index()
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    rows = [(doc, item, *place) for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                            for item, place in leaks(plain(text), index).items()]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                            zip(*rows), (*[pa.int64()] * 4, pa.int32()), strict=True)], ["doc_id", "item_id", "start", "end", "edits"])

        some = texts.mapInArrow(search, "doc_id long, item_id long, start long, end long, edits int")
        found = some if found is None else found.unionAll(some)
    return found


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of the evaluation benchmark."""
    return benchmark_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))

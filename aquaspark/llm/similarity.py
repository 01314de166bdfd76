"""Near-duplicate texts: groups of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

The join is a T-occurrence search: a partner must hold at least T of a document's shingles. With
DivideSkip's division, a document's inverted lists are merged from the shortest on, and only until
the longer ones alone could not make up T any more. Those are never read: a candidate's sorted
shingles are probed by binary search instead. Shingles that the same documents hold, such as those
of a passage that was copied whole, have one list between them, which counts as often.

1. Equal shingle sets become one node. A first merge over each set's least hashes drops every
   node that can't have a partner, which leaves the join the near copies only.
2. The short lists give each node one candidate per list, the list's hub: the set with the fewest
   shingles of its own, as a text that others were copied from has. Verified links form components,
   so a large group of copies costs links in proportion to its size, not its square.
3. Candidates that are still in different components are all verified, so no link is lost. A list
   with many such pairs is merged with the following lists first, where that leaves fewer of
   them, and only documents that can still reach T stay. A bound on the
   shingles in common, from a short sketch of each set, then drops pairs that can't reach T before any set is fetched.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aquaspark.llm.staging import components, staged

WORDS = 5
#: Similarity in percent.
PERCENT = 80
#: Bits of the map of documents that may have a partner; what a task holds doesn't grow with the corpus.
MAP_BITS = 1 << 23
#: Bits of a set's sketch, a multiple of 64; more bits tell longer texts apart before their shingles are compared.
SKETCH_BITS = 512
#: Words hashed at once.
WINDOW_WORDS = 100_000

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, remembered by the process."""
    if base not in known or len(known[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base][:n]


def shingles(text: str | None, words: int = WORDS, window: int = WINDOW_WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run, an empty one none."""
    every = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not every:
        return np.zeros(0, np.uint64)
    words, found = min(words, len(every)), []
    for at in range(0, len(every) - words + 1, window):
        some = every[at : at + window + words - 1]
        data = np.frombuffer(b" ".join(some), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)[: len(some) - words + 1]
        sums = np.append(np.uint64(0), np.cumsum(_BYTE[data] * _powers(_BASE, len(data))))
        code = (sums[ends[words - 1 :]] - sums[starts]) * _powers(_UNBASE, len(data))[starts]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        found.append(np.unique(code ^ (code >> np.uint64(32))))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def least_shared(size, percent: int = PERCENT):
    """Shingles that any partner of a set of this size must share."""
    return -(-size * percent // 100)


def _sets(documents: DataFrame, words: int, percent: int, only: np.ndarray | None = None) -> DataFrame:
    """(doc_id, size, node, hashes): the set's own hash, and the least shingles, which the first merge needs.

    With ``only``, a map of doc_ids, the other documents are passed over and all shingles are given.
    """
    def make(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                if only is not None:
                    part = part.filter(pa.array(only[part.column(0).to_numpy(zero_copy_only=False).astype(np.int64) % MAP_BITS]))
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    held = shingles(text, words)
                    n = len(held)
                    node = int(((held * np.uint64(0x9FB21C651E98DF25)) ^ (held >> np.uint64(29))).sum(dtype=np.uint64)) ^ n
                    some = held if only is not None else held[: n - least_shared(n, percent) + 1 + n // 20]
                    rows.append((doc, n, node - (1 << 64) if node >> 63 else node, some.view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())), strict=True)], ["doc_id", "size", "node", "hashes"])

    return documents.select("doc_id", "text").mapInArrow(make, "doc_id long, size int, node long, hashes array<long>")


def _shared(sets: DataFrame) -> DataFrame:
    """(hash, node, count, list) of each shingle that several nodes of ``sets(node, hashes)`` hold; counting and joining share one shuffle.

    ``list`` is equal for shingles that the same nodes hold.
    """
    lists = sets.select(F.explode("hashes").alias("hash"), "node").repartition("hash")
    held = lists.groupBy("hash").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("list"))
    return lists.join(held.where("count > 1"), "hash")


def _document_map(documents: DataFrame) -> np.ndarray:
    """Bit map of doc_ids modulo its size; built by Spark, at most MAP_BITS / 32 rows reach the driver."""
    place = F.pmod("doc_id", F.lit(MAP_BITS))
    words = documents.groupBy(F.floor(place / 32).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(doc_id, {MAP_BITS}) % 32 as int))")).alias("bits"))
    held = np.zeros(MAP_BITS // 32, "<u4")
    for word, bits in words.collect():
        held[word] = bits
    return np.unpackbits(held.view(np.uint8), bitorder="little").astype(bool)


def _least(percent: int):
    """How many shingles any partner of a set of ``size`` must share."""
    return F.ceil(F.col("size") * percent / 100 - 1e-9)


def _most(percent: int):
    """The largest partner of a set that could still be similar, when ``skipped`` of its ``shared`` shingles are not in common."""
    return (F.floor((F.col("shared") - F.col("skipped")) * (100 + percent) / percent + 1e-9) - F.col("size")).cast("int")


def _lists(sets: DataFrame) -> DataFrame:
    """(node, size, shared, last, place, hash, skipped, end) of each set's lists, numbered by ``place`` from the shortest to ``last``.

    ``shared`` counts the shingles that other sets have too, ``skipped`` those in shorter lists and ``end`` those up to this list.
    """
    lists = _shared(sets).repartition("node").groupBy("node", "list").agg(F.first("count").alias("count"), F.count("*").alias("weight"))
    whole, rising = Window.partitionBy("node"), Window.partitionBy("node").orderBy("count", "list")
    return (lists.withColumns({"place": F.row_number().over(rising), "end": F.sum("weight").over(rising.rowsBetween(Window.unboundedPreceding, 0)),
                               "shared": F.sum("weight").over(whole), "last": F.count("*").over(whole)})
                 .join(sets.select("node", "size"), "node")
                 .select("node", "size", "shared", "last", "place", F.col("list").alias("hash"), (F.col("end") - F.col("weight")).alias("skipped"), "end"))


def _able(lists: DataFrame, percent: int) -> DataFrame:
    """Entries that can belong to a similar pair, with ``most``, the size of the largest such partner."""
    return lists.withColumn("most", _most(percent)).where(F.col("most") * 100 >= F.col("size") * percent)


def _merged(entries: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Entries of the lists that come of merging each entry's list with the next one in common, or with none if there is no other."""
    left = F.col("shared") - F.col("skipped") - _least(percent)
    ended = entries.withColumns({"skipped": F.col("skipped") + F.col("shared") - F.col("end"), "place": F.lit(None).cast("int"), "hash": F.xxhash64("hash")})
    following = F.explode(F.sequence(F.col("place") + 1, F.least(F.col("place") + 1 + left, "last").cast("int")))
    after = entries.where("place < last").withColumns({"place": following}).alias("e").join(
        lists.select("node", "place", F.col("hash").alias("next"), F.col("skipped").alias("before"), F.col("end").alias("next_end")), ["node", "place"])
    after = after.withColumns({"skipped": F.col("skipped") + F.col("before") - F.col("end"), "end": F.col("next_end"), "hash": F.xxhash64("hash", "next")})
    return _able(after.select(*entries.columns).unionByName(ended.select(*entries.columns)), percent)


def _pairs():
    """From a list's entries ``n`` of each group, about twice the number of pairs between groups."""
    return (F.sum("n") - F.max("n")) * F.sum("n")


def _apart(entries: DataFrame, percent: int) -> DataFrame:
    """``entries`` of lists that hold several groups, with the list's largest group ``main``, its ``pairs`` and whether it looks ``long``.

    A long list has more pairs than merging it with the following ones is likely to give entries.
    """
    left = F.col("shared") - F.col("skipped") - _least(percent)
    following = F.least(left, left * F.try_divide(F.col("last") - F.col("place"), F.col("shared") - F.col("end")))
    held = entries.groupBy("hash", "group").agg(F.count("*").alias("n"), F.sum(F.coalesce(following, F.lit(0)) + 2).alias("fan"), F.min("size").alias("least"),
                                                F.max("most").alias("most"), F.count("place").alias("open"))
    lists = held.groupBy("hash").agg(F.max_by("group", "n").alias("main"), F.count("*").alias("groups"), F.min("least").alias("least_size"), F.max("most").alias("most_size"),
                                     _pairs().alias("pairs"), ((F.sum("open") > 0) & (_pairs() > 2 * F.sum("fan"))).alias("long"))
    return entries.join(lists.where("groups > 1").drop("groups"), "hash").where("most >= least_size and size <= most_size").drop("least_size", "most_size")


def remaining_pairs(entries: DataFrame, lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of nodes in different groups that may be similar, from ``entries`` of ``lists`` with a column ``group``.

    Merging a long list with the following ones is kept where it leaves less than half of the pairs,
    so the work shrinks from step to step; otherwise the list is paired as it is.
    """
    columns, found = entries.columns, []
    while True:
        apart = staged(_apart(entries, percent), "lists-apart")
        long, paired = apart.where("long"), apart.where("not long")
        more = not long.isEmpty()
        if more:
            merged = staged(_merged(long.withColumn("parent", F.col("hash")).drop("main", "long"), lists, percent), "merged-lists")
            after = merged.groupBy("parent", "hash", "group").agg(F.count("*").alias("n"), F.first("pairs").alias("pairs")).groupBy("parent", "hash").agg(
                _pairs().alias("left"), F.first("pairs").alias("pairs"))
            vain = staged(after.groupBy("parent").agg(F.sum("left").alias("left"), F.first("pairs").alias("pairs")).where("2 * left >= pairs").select("parent"), "vain")
            paired = paired.unionByName(long.join(vain, F.col("hash") == F.col("parent"), "left_semi"))
            entries = merged.join(vain, "parent", "left_anti").select(*columns)
        paired = staged(paired.join(sketches, "node"), "paired-lists")
        found.append(_candidates(paired.where(F.col("group") != F.col("main")), paired, percent, differ="group"))
        if not more:
            return reduce(DataFrame.unionAll, found).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that are similar enough, found by probing one sorted set with the other."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a, b):
            a, b = (a, b) if len(a) <= len(b) else (b, a)
            at = np.searchsorted(b, a)
            common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            return 100 * common >= percent * (len(a) + len(b) - common)
        return pd.Series([one(np.sort(a), np.sort(b)) for a, b in zip(left, right)], dtype=bool)

    a = sets.select(F.col("node").alias("a"), F.col("hashes").alias("left"))
    b = sets.select(F.col("node").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(a, "a").join(b, "b").where(similar("left", "right")).select("a", "b")


def _sketches(sets: DataFrame) -> DataFrame:
    """(node, bits): for each of SKETCH_BITS residues, whether an odd number of the set's shingles have it."""
    @F.pandas_udf("array<long>")
    def bits(hashes: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.bincount(h & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1, bitorder="little").view("<i8") for h in hashes])

    return sets.select("node", bits("hashes").alias("bits"))


def _candidates(one: DataFrame, other: DataFrame, percent: int, differ: str = "node") -> DataFrame:
    """Distinct pairs from lists (hash, node, size, most) that could reach the similarity and differ in a column.

    With a column ``bits`` of sketches, sets whose sketches differ in more bits than similar sets do in shingles are no pair.
    """
    x, y = one.alias("x"), other.alias("y")
    fits = F.expr(f"x.size <= y.most and y.size <= x.most and least(x.size, y.size) * 100 >= greatest(x.size, y.size) * {percent}")
    if "bits" in one.columns:
        differing = " + ".join(f"bit_count(x.bits[{k}] ^ y.bits[{k}])" for k in range(SKETCH_BITS // 64))
        fits &= F.expr(f"({differing}) * {100 + percent} <= (x.size + y.size) * {100 - percent}")
    return (x.join(y, (F.col("x.hash") == F.col("y.hash")) & (F.col(f"x.{differ}") != F.col(f"y.{differ}")) & fits)
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents(doc_id, text)``.

    ``component_id`` is the least doc_id that links lead to. A null or empty text has no shingle and
    no link. Rows need a doc_id; rows that share one count as one document only where their texts are equal.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    least = staged(_sets(documents, words, percent), "least-hashes")
    nodes = staged(least.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size")), "nodes")
    shared = _shared(least.where("size > 0").groupBy("node").agg(F.first("hashes").alias("hashes"))).groupBy("node").count()
    near = staged(shared.join(nodes, "node").where("count >= 1 + floor(size / 20)").select("node", "doc_id"), "near")
    sets = _sets(documents, words, percent, _document_map(near)).join(near.select("node"), "node", "left_semi")
    sets = staged(sets.select("node", "size", "hashes").dropDuplicates(["node"]), "sets")

    lists = staged(_lists(sets), "lists")
    short = _able(lists, percent)
    hubs = short.groupBy("hash").agg(F.min(F.struct((F.col("size") - F.col("shared")).alias("own"), "node", "size", "most")).alias("hub")).select("hash", "hub.*")
    links = staged(_verified(_candidates(hubs, short, percent), sets, percent), "hub-links")

    grouped = components(links).withColumnRenamed("component", "group")
    entries = short.join(grouped, "node", "left").withColumn("group", F.coalesce("group", "node"))
    left = remaining_pairs(entries, lists, _sketches(sets), percent)
    every = components(links.unionAll(_verified(left, sets, percent)))

    first = nodes.select("node", "doc_id").join(every, "node", "left").withColumn("component", F.coalesce("component", "node"))
    component = first.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = first.join(component, "component").select("node", "component_id")
    return (least.select("doc_id", "size", F.when(F.col("size") > 0, F.col("node")).alias("node")).join(of_node, "node", "left")
                 .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents, of which training should see one."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))

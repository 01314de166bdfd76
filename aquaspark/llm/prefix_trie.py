"""Prefix trie of conversations: which openings are shared, and how much text a shared cache saves.

The trie is built as van Emde Boas lays trees out. Sequences of turns are cut at half depth, the
prefix up to the cut gets a name, and equal halves merge; the upper trie and the forests that hang
from named prefixes are then cut in the same way, all at once, until single turns remain. Totals
return along the same cuts: subtrees are summed over twice as many levels in each round, and then
grafted onto the depths in between. So a trie of depth d takes a number of rounds in proportion to
log d, however many conversations pass a node.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aquaspark.llm.staging import staged

#: Name of the node without turns.
ROOT = ""
#: Conversation ids are joined into runs over this range of ids before they are hashed in order.
RUN_IDS = 4096
#: Nodes with more than this share of all children are joined by broadcast; there can't be more of them than its inverse.
HEAVY_SHARE = 1 / 5000

_PIECES = "size int, root string, end string, depth int, turns array<string>, n long, least long, sequence string"


def _name(root: Column, turns: Column) -> Column:
    return F.md5(F.concat(root, F.array_join(turns, "")))


def _cut(sequences: DataFrame) -> DataFrame:
    """Each sequence as pieces whose sizes are powers of two, largest first; one of size 0 tells the node where it stops."""
    def cut(batches):
        for batch in batches:
            rows = []
            for sequence, turns, n, least in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                root, at = ROOT, 0
                for bit in reversed(range(len(turns).bit_length())):
                    if len(turns) >> bit & 1:
                        piece = turns[at : at + (1 << bit)]
                        end = hashlib.md5((root + "".join(piece)).encode()).hexdigest()
                        rows.append((1 << bit, root, end, at, piece, n, least, None))
                        root, at = end, at + len(piece)
                rows.append((0, root, root, at, [], n, least, sequence))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.string(), pa.string(), pa.int32(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string()), strict=True)],
                    [field.split()[0] for field in _PIECES.split(", ")])

    return sequences.select("sequence", "turns", "n", "least").mapInArrow(cut, _PIECES)


def _halves(pieces: DataFrame, half: int) -> DataFrame:
    first, second = F.slice("turns", 1, half), F.slice("turns", half + 1, half)
    cut = pieces.withColumn("middle", _name(F.col("root"), first))
    upper = F.struct("root", F.col("middle").alias("end"), "depth", first.alias("turns"))
    lower = F.struct(F.col("middle").alias("root"), "end", (F.col("depth") + half).alias("depth"), second.alias("turns"))
    return cut.select(F.explode(F.array(upper, lower)).alias("piece"), "n", "least").select("piece.*", "n", "least")


def _ids_hash(members: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): SHA-256 of each sequence's conv_ids in order, joined by commas.

    The hash needs its input in order, so a sequence's ids pass one task; they arrive as joined runs
    and stream through, and only the state of the hash is held.
    """
    runs = (members.groupBy("sequence", F.floor(F.col("conv_id") / RUN_IDS).alias("run"))
                   .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if sequence == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = sequence, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*done)], ["sequence", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["sequence", "ends_sha256"])

    return (runs.repartition("sequence").sortWithinPartitions("sequence", "run").select("sequence", "ids")
                .mapInArrow(digest, "sequence string, ends_sha256 string"))


def _summed(*parts: DataFrame) -> DataFrame:
    """(node, depth, saved, leaves) added up per node."""
    return reduce(DataFrame.unionByName, parts).groupBy("node").agg(F.max("depth").alias("depth"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))


def _carried(links: DataFrame, totals: DataFrame) -> DataFrame:
    """Totals of the lower ends of ``links``, at their upper ends."""
    lower = totals.select(F.col("node").alias("end"), "saved", "leaves")
    return links.select("root", "end", "depth").join(lower, "end").select(F.col("root").alias("node"), "depth", "saved", "leaves")


def _subtree_totals(nodes: DataFrame, links: dict[int, DataFrame], deepest: int) -> DataFrame:
    """Sums of ``saved`` and ``leaves`` over the whole subtree of each node.

    ``links[h]`` leads from every node at a depth that h divides to those h levels below it.
    """
    span, near = 1, {1: nodes.select("node", "depth", "saved", "leaves")}
    while span <= deepest:  # near[h]: sums over h levels, for depths that h divides
        even = F.col("depth") % (2 * span) == 0
        near[2 * span] = staged(_summed(near[span].where(even), _carried(links[span].where(even), near[span])), "near-totals")
        span *= 2
    whole = [near[span]]
    while span > 1:
        span //= 2
        odd = F.col("depth") % (2 * span) == span
        known = reduce(DataFrame.unionByName, whole)
        whole.append(staged(_summed(near[span].where(odd), _carried(links[span].where(odd), known)), "whole-totals"))
    return reduce(DataFrame.unionByName, whole)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    Columns: ``conv_id`` (least conversation that opens so), ``depth`` (turns), ``parent_conv_id``
    (that of the opening without its last turn), ``n_convs``, ``n_children``, ``n_leaves`` (openings
    below or at this one that nothing continues), ``saved_tokens`` (characters that need not be read
    again, summed over the same openings) and ``ends_sha256`` (of the conversations that end here).

    Turns are ordered by ``turn``, null first; equal numbers by a hash of role and text. A null role
    or text counts as an empty one, and repeated rows are turns of their own. Turns without conv_id belong to no
    conversation and are left out. ``conversations(conv_id)`` may name further ones, without turns.
    Without any conversation the result is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # a turn is written as the hash of its role and text, and its number of characters
    turn = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lit(":"), F.length(text).cast("string"))
    every = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn.alias("as_text")).alias("turn"))
    if conversations is not None:
        every = every.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = every.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["as_text"]).alias("turns"))
    members = staged(ordered.withColumn("sequence", _name(F.lit(ROOT), F.col("turns"))), "conversations")
    sequences = members.groupBy("sequence").agg(F.first("turns").alias("turns"), F.count("*").alias("n"), F.min("conv_id").alias("least"))
    cut = staged(_cut(sequences), "cut-conversations")

    deepest = cut.agg(F.max("depth")).first()[0] or 0
    size, links, above = 1 << deepest.bit_length(), {}, None
    while size >= 1:
        pieces = cut.where(F.col("size") == size).select("root", "end", "depth", "turns", "n", "least")
        if above is not None:
            pieces = pieces.unionByName(_halves(above, size))
        above = links[size] = staged(pieces.groupBy("root", "end").agg(
            F.first("depth").alias("depth"), F.first("turns").alias("turns"), F.sum("n").alias("n"), F.min("least").alias("least")), "trie-links")
        size //= 2

    children = links[1].groupBy(F.col("root").alias("node")).agg(F.count("*").alias("n_children"))
    own = links[1].select(F.col("end").alias("node"), F.col("root").alias("parent"), (F.col("depth") + 1).alias("depth"), "n", "least",
                          ((F.col("n") - 1) * F.substring_index(F.col("turns")[0], ":", -1).cast("long")).alias("saved"))
    top = cut.where("size = 0").agg(F.sum("n").alias("n"), F.min("least").alias("least")).where("n > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), "n", "least", F.lit(0).cast("long").alias("saved"))
    nodes = staged(own.unionByName(top).join(children, "node", "left").fillna(0, ["n_children"])
                      .withColumn("leaves", (F.col("n_children") == 0).cast("long")), "trie-nodes")
    totals = _subtree_totals(nodes, links, deepest).select("node", F.col("saved").alias("saved_tokens"), F.col("leaves").alias("n_leaves"))
    ends = cut.where("size = 0").select("sequence", F.col("root").alias("node")).join(_ids_hash(members), "sequence").select("node", "ends_sha256")

    names = nodes.select(F.col("node").alias("parent"), F.col("least").alias("parent_least"), "n_children")
    heavy = names.where(F.col("n_children") > HEAVY_SHARE * nodes.count()).select("parent", F.col("parent_least").alias("heavy_least"))
    found = nodes.join(F.broadcast(heavy), "parent", "left")
    # nodes whose parent is known by now look up themselves, so that no key gathers them
    found = found.withColumn("parent", F.when(F.col("heavy_least").isNull(), F.col("parent")).otherwise(F.col("node")))
    found = found.join(names.drop("n_children"), "parent", "left").join(totals, "node").join(ends, "node", "left")
    return found.select(F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.coalesce("heavy_least", "parent_least").alias("parent_conv_id"),
                        F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

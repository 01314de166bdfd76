"""Merkle manifest of a dataset: one root hash names every row, and each row's proof leads up to it.

Each source has a tree over its rows in order of doc_id, and the sources' roots form the tree on top.
Rows are dealt into aligned blocks, which hash their two lowest levels alone. From there on blocks
exchange roots like a butterfly: in each round, up to ``fanout`` blocks with the same place in
neighbouring groups swap the roots of their groups, and each hashes the common parent itself. So
after the last round every block holds its whole proof, and nothing is sent down the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from aquaspark.llm.staging import staged

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVELS = "array<struct<left:string,right:string>>"


def leaf_hash(*fields: str) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(F.slice(nodes, i * fanout + 1, fanout)), 256))


def _siblings(nodes: Column, at: Column, fanout: int) -> Column:
    """The hashes before and after place ``at`` within its run."""
    start = at - at % fanout
    return F.struct(_joined(F.slice(nodes, start + 1, at - start)).alias("left"),
                    _joined(F.slice(nodes, at + 2, start + fanout - at - 1)).alias("right"))


def _placed(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``tree`` (one number per group, ascending), its ``size`` and each row's ``position`` in it.

    Rows are sorted by range over all tasks. Only one count per group and task is needed to number
    them, so a group may hold any share of the rows.
    """
    rows = staged(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                      .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), name)
    whole = Window.partitionBy("of_group")
    before = F.sum("n").over(whole.orderBy("of_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = staged(rows.groupBy(F.col(group).alias("of_group"), F.col("task").alias("of_task"))
                      .agg(F.min("at").alias("first"), F.count("*").alias("n"))
                      .select("of_group", "of_task", "first", F.coalesce(before, F.lit(0)).alias("before"),
                              F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size")), f"{name}-runs")
    return (rows.join(runs, (F.col("task") == F.col("of_task")) & F.col(group).eqNullSafe(F.col("of_group")))
                .withColumn("position", F.col("at") - F.col("first") + F.col("before"))
                .drop("at", "task", "first", "before", "of_group", "of_task"))


def _exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes(tree, size, position, hash)`` with the tree's root as ``hash`` and the way there as ``levels``."""
    nodes = nodes.withColumn("levels", F.array().cast(_LEVELS))
    largest, width = nodes.agg(F.max("size")).first()[0] or 0, 1
    while width < largest:
        group, groups = F.floor(F.col("position") / width), F.ceil(F.col("size") / width)
        seat = F.col("position") % width
        # a last group with fewer members also serves the seats that it lacks
        members = F.col("size") - (groups - 1) * width
        seats = F.when((group == groups - 1) & (group % fanout > 0), F.sequence(seat, F.lit(width - 1).cast("long"), members)).otherwise(F.array(seat))
        met = Window.partitionBy("tree", F.floor(F.col("group") / fanout), "seat")
        swapped = (nodes.withColumn("group", group).withColumn("own_seat", seat).withColumn("alone", groups == 1)
                        .withColumn("seat", F.explode(seats))
                        .withColumn("met", F.sort_array(F.collect_list(F.struct("group", "hash")).over(met)))
                        .where("seat = own_seat"))
        some = {side: _joined(F.transform(F.filter("met", keep), lambda m: m["hash"])) for side, keep in
                {"left": lambda m: m["group"] < F.col("group"), "right": lambda m: m["group"] > F.col("group")}.items()}
        swapped = swapped.withColumn("level", F.struct(some["left"].alias("left"), some["right"].alias("right")))
        nodes = (swapped.withColumn("levels", F.when(F.col("alone"), F.col("levels")).otherwise(F.concat("levels", F.array("level"))))
                        .withColumn("hash", F.when(F.col("alone"), F.col("hash")).otherwise(F.sha2(F.concat("level.left", "hash", "level.right"), 256)))
                        .drop("group", "own_seat", "alone", "seat", "met", "level"))
        width *= fanout
    return nodes


def row_proofs(documents: DataFrame, received_text: str | None = None, fanout: int = FANOUT) -> DataFrame:
    """(doc_id, leaf, received_leaf, subroot, root, levels) for every row of ``documents(doc_id, source, lang, n_chars, text)``.

    ``levels`` is the proof: for each level from the leaf to the root, the siblings' hashes before and
    after the node. ``received_leaf`` is the leaf with the text of the column ``received_text`` (the
    text as it arrived elsewhere), or the leaf itself without one. Nulls in any column are hashed as
    such; a null source is a source of its own and comes first, and so does a null doc_id. Rows that
    share source and doc_id follow the order of their leaves. An empty table gives an empty result.
    """
    leaves = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              leaf_hash(*FIELDS).alias("leaf"), leaf_hash(*FIELDS[:-1], received_text or FIELDS[-1]).alias("received_leaf"))
    placed = _placed(staged(leaves, "leaves"), "source", ["doc_id", "leaf", "received_leaf"], "sorted-leaves")
    block_rows = fanout * fanout
    blocks = (placed.groupBy("tree", F.ceil(F.col("size") / block_rows).alias("size"), F.floor(F.col("position") / block_rows).alias("position"))
                    .agg(F.sort_array(F.collect_list(F.struct(F.col("position").alias("place"), "doc_id", "leaf", "received_leaf"))).alias("rows"))
                    .withColumn("leaves", F.transform("rows", lambda r: r["leaf"])).withColumn("parents", _parents(F.col("leaves"), fanout)))
    # a tree of one block ends as soon as one node is left; in larger trees all blocks reach the same height
    height = F.when((F.col("size") > 1) | (F.size("leaves") > fanout), 2).when(F.size("leaves") > 1, 1).otherwise(0)
    top = F.when(F.col("height") == 2, _parents(F.col("parents"), fanout)[0]).when(F.col("height") == 1, F.col("parents")[0]).otherwise(F.col("leaves")[0])
    blocks = staged(blocks.withColumn("height", height).withColumn("hash", top), "manifest-blocks")

    trees = staged(_exchanged(blocks.select("tree", "size", "position", "hash"), fanout), "manifest-trees")
    subroots = trees.where("position = 0").select(F.lit(0).alias("dataset"), F.col("tree").alias("of_tree"), "hash")
    sources = _exchanged(_placed(subroots, "dataset", ["of_tree"], "sources"), fanout)
    sources = staged(sources.select(F.col("of_tree").alias("tree"), F.col("hash").alias("root"), F.col("levels").alias("upper")), "manifest-root")
    upper = trees.join(sources, "tree").select("tree", "position", F.col("hash").alias("subroot"), "root", F.concat("levels", "upper").alias("levels"))

    def row(r, i):
        lower = F.slice(F.array(_siblings(F.col("leaves"), i, fanout), _siblings(F.col("parents"), F.floor(i / fanout).cast("int"), fanout)), 1, F.col("height"))
        return F.struct(r["doc_id"].alias("doc_id"), r["leaf"].alias("leaf"), r["received_leaf"].alias("received_leaf"), F.concat(lower, "levels").alias("levels"))

    rows = blocks.drop("hash", "size").join(upper, ["tree", "position"]).select("subroot", "root", F.explode(F.transform("rows", row)).alias("row"))
    return rows.select("row.doc_id", "row.leaf", "row.received_leaf", "subroot", "root", "row.levels")


def verified_rows(documents: DataFrame, received_text: str, fanout: int = FANOUT) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): which rows arrived as the manifest has them.

    The root is worked out anew from each received row and its proof; ``proof_sha256`` names the
    proof without repeating it. Odd rows are treated as in ``row_proofs``.
    """
    siblings = _joined(F.transform("levels", lambda level: F.concat(level["left"], level["right"])))
    folded = F.aggregate("levels", F.col("received_leaf"), lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
    return (row_proofs(documents, received_text, fanout)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

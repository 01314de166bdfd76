"""Written intermediate tables and connected components, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aquaspark.session import run_folder


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once into the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the work before them.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least id around that node."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)`` that is not the least id it can reach.

    ``component`` is the least id reachable from ``node``. Alternating star contraction: each
    round shrinks the paths and writes its links, and no component is ever gathered in one task.
    Null ends and self-links are ignored.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").cast("long").alias("a"),
                                                F.least("a", "b").cast("long").alias("b")).distinct(), "links")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark or seen[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
        edges = staged(_small_star(_large_star(edges)), "links")

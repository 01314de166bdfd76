"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has its own codebook, and the pairs of centres form a grid of cells. A
vector visits cells in order of distance (multi-sequence traversal) until, for vectors at the
threshold, the wanted share of partners is reached; exact cosines then decide. Every vector is
indexed; only the codebooks come from a bounded sample.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aquaspark.llm.staging import components, staged

COSINE = 0.93
RECALL = 0.99
#: Vectors from which codebooks are learned.
SAMPLE = 10_000
#: Vectors of a label that a cell should hold.
CELL_VECTORS = 64
#: Vectors of a cell compared at once, on either side.
BLOCK_VECTORS = 2048


@dataclass
class Grid:
    """Codebooks of the two halves, and how many of the nearest cells to visit."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int

    @staticmethod
    def distances(part: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (part**2).sum(1)[:, None] - 2 * part @ centres.T + (centres**2).sum(1)[None]

    @classmethod
    def codebook(cls, part: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
        centres = part[np.random.default_rng(7).permutation(len(part))[:size]].copy()
        for _ in range(rounds):
            own = cls.distances(part, centres).argmin(1)
            count = np.bincount(own, minlength=len(centres))
            total = np.zeros_like(centres)
            np.add.at(total, own, part)
            centres[count > 0] = total[count > 0] / count[count > 0, None]
        return centres

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, cosine: float, recall: float) -> Grid:
        """``visits`` reaches ``recall`` for partners placed at the threshold in random directions."""
        half = sample.shape[1] // 2
        grid = cls((cls.codebook(sample[:, :half], size), cls.codebook(sample[:, half:], size)), 1)
        some = sample[:2000]
        aside = np.random.default_rng(11).normal(size=some.shape)
        aside -= (aside * some).sum(1)[:, None] * some
        aside /= np.maximum(1e-12, np.linalg.norm(aside, axis=1))[:, None]
        partner = np.array(grid.own_cells(cosine * some + math.sqrt(1 - cosine**2) * aside))
        a, b = grid.distances(some[:, :half], grid.halves[0]), np.sort(grid.distances(some[:, half:], grid.halves[1]))
        width, rows = len(grid.halves[1]), np.arange(len(some))
        reach = a[rows, partner // width] + grid.distances(some[:, half:], grid.halves[1])[rows, partner % width]
        # the walk would pass all cells nearer than the partner's; counting them needs no walk
        rank = [int(np.searchsorted(near, far - own).sum()) for near, far, own in zip(b, reach, a)]
        grid.visits = int(np.quantile(rank, recall, method="higher")) + 1
        return grid

    def own_cells(self, vectors: np.ndarray) -> list[int]:
        return [order[0] for order in self.nearest(vectors, 1)]

    def nearest(self, vectors: np.ndarray, visits: int) -> list[list[int]]:
        """The nearest cells of each vector, in order: a heap walks the two sorted lists of centres together."""
        half, width = vectors.shape[1] // 2, len(self.halves[1])
        far = [self.distances(vectors[:, :half], self.halves[0]), self.distances(vectors[:, half:], self.halves[1])]
        order = [d.argsort(1) for d in far]
        out = []
        for a, b, i, j in zip(*(np.take_along_axis(d, o, 1).tolist() for d, o in zip(far, order)), *(o.tolist() for o in order), strict=True):
            heap, cells = [(a[0] + b[0], 0, 0)], []
            while heap and len(cells) < visits:
                _, x, y = heapq.heappop(heap)
                cells.append(i[x] * width + j[y])
                if y + 1 < len(b):
                    heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
                if y == 0 and x + 1 < len(a):
                    heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
            out.append(cells)
        return out


def _matrix(vectors) -> np.ndarray:
    """Rows of equal length, scaled to length 1."""
    made = np.array([np.asarray(v, float) for v in vectors])
    made /= np.abs(made).max(1)[:, None]
    return made / np.linalg.norm(made, axis=1)[:, None]


def _links(key, index: pd.DataFrame, queries: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the two sides of one cell: per vector their number and the least vector that they lead to here.

    A link that the other side finds too, in the query's own cell, is counted there for that side.
    """
    if not len(index) or not len(queries):
        return pd.DataFrame({"vec_id": [], "n_links": [], "least": []}).astype("int64")
    q_id, i_id = queries["vec_id"].to_numpy(), index["vec_id"].to_numpy()
    near = _matrix(queries["embedding"]) @ _matrix(index["embedding"]).T >= cosine
    near &= q_id[:, None] != i_id[None]
    known = {cell: np.array([cell in cells for cells in index["cells"]]) for cell in {c[0] for c in queries["cells"]}}
    alone = near & ~np.array([known[c[0]] for c in queries["cells"]])
    q_links = near @ index["copies"].to_numpy()
    i_links = queries["copies"].to_numpy() @ alone
    q_least, i_least = q_id.copy(), i_id.copy()
    while True:  # spread the least id along the links of this cell
        a = np.minimum(q_least, np.where(near, i_least[None], np.iinfo(np.int64).max).min(1))
        b = np.minimum(i_least, np.where(near, a[:, None], np.iinfo(np.int64).max).min(0))
        if (a == q_least).all() and (b == i_least).all():
            break
        q_least, i_least = a, b
    out = pd.DataFrame({"vec_id": np.append(q_id, i_id), "n_links": np.append(q_links, i_links), "least": np.append(q_least, i_least)})
    return out[np.append(near.any(1), near.any(0))].astype("int64")


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors(vec_id, embedding, label)``.

    Only vectors of the same non-null label and the same length are compared, by cosine in double
    precision. Null and zero vectors, and those with null or non-finite components, link with
    nothing. ``component_id`` is the least vec_id that links lead to. Rows need a vec_id of their own.
    An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & sound).withColumn("width", F.size("embedding"))
    alike = staged(usable.groupBy("label", "width", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    single = rows.select("vec_id")

    result, widths = None, [r["width"] for r in alike.groupBy("width").count().orderBy(F.desc("count")).collect()]
    for width in widths:  # one in a sound table: its vectors share a length
        some = _links_of_width(alike.where(F.col("width") == width), cosine, recall)
        result = some if result is None else result.unionAll(some)
    if result is None:
        return single.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = staged(result, "vector-links")
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    nodes = (alike.join(counted, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                  .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "vec_id").alias("component_id")))
    of_vector = usable.select("vec_id", "label", "embedding").join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (single.join(of_vector, "vec_id", "left")
                  .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
                  .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links_of_width(alike: DataFrame, cosine: float, recall: float) -> DataFrame:
    """(vec_id, n_links, least) by cell for distinct vectors of one length."""
    total, labels = alike.agg(F.count("*"), F.count_distinct("label")).first()
    drawn = alike.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < min(1.0, SAMPLE / total) * 1_000_003).select("embedding").collect()
    sample = _matrix([r[0] for r in drawn] or [alike.first()["embedding"]])
    size = max(1, min(len(sample), round(math.sqrt(total / labels / CELL_VECTORS))))
    grid = Grid.fit(sample, size, cosine, recall)

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                cells = grid.nearest(_matrix(part.column(1).to_pylist()), grid.visits)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int32()))], ["vec_id", "embedding", "label", "copies", "cells"])

    kinds = {f.name: f.dataType.simpleString() for f in alike.schema}
    placed = staged(alike.select("vec_id", "embedding", "label", "copies").mapInArrow(
        place, f"vec_id long, embedding {kinds['embedding']}, label {kinds['label']}, copies long, cells array<int>"), "placed-vectors")
    index = placed.withColumn("cell", F.col("cells")[0])
    queries = placed.withColumn("cell", F.explode("cells"))
    # large cells are compared block by block; both sides are repeated for the other's blocks
    blocks = lambda side, name: side.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))
    sizes = staged(blocks(index, "index_blocks").join(blocks(queries, "query_blocks"), ["label", "cell"]), "cell-sizes")

    def dealt(side, own, other):
        own_block = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        named = [F.col(c).alias(c) for c in ("label", "cell", "vec_id", "embedding", "copies", "cells")]
        return side.join(sizes, ["label", "cell"]).select(*named, own_block, F.explode(
            F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"))

    keys = ["label", "cell", "index_block", "query_block"]
    return dealt(index, "index", "query").groupBy(*keys).cogroup(dealt(queries, "query", "index").groupBy(*keys)).applyInPandas(
        lambda key, a, b: _links(key, a, b, cosine), "vec_id long, n_links long, least long")


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))

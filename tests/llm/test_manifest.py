"""The manifest's hashes and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from aquaspark.llm.manifest import row_proofs, verified_rows

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, seen string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = i - i % fanout
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + fanout])))
        nodes, at = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)], [i // fanout for i in at]
    return nodes[0], ways


def expected(rows, fanout: int) -> dict:
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        some = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        trees[source] = some, *tree([leaf(r[:5]) for r in some], fanout)
    root, upper = tree([trees[s][1] for s in sources], fanout)
    out = {}
    for source, above in zip(sources, upper):
        some, subroot, ways = trees[source]
        for row, way in zip(some, ways):
            folded = leaf((*row[:4], row[5]))
            for left, right in way + above:
                folded = sha(left, folded, right)
            out.setdefault((row[0], leaf(row[:5])), []).append((subroot, root, sha(*[x + y for x, y in way + above]), folded, folded == root))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("fanout,sizes", [(2, [1, 2, 9, 23, 4, 5, 3]), (3, [82, 1, 10, 28]), (16, [300, 17])])
def test_proofs_equal_a_plain_tree(spark, fanout, sizes):
    draw = random.Random(fanout)
    rows = [(doc, None if s == 0 else f"ü{s}" if s % 2 else f"Z{s}", draw.choice(["en", None]), draw.choice([5, None]), text := draw.choice(["Ab é", "", None, "long " * 99]),
             text if doc % 3 or text is None else text.lower()) for s, n in enumerate(sizes) for doc in range(s * 1000, s * 1000 + n)]
    rows += [(None, "Z2", None, None, None, None), (1000, "ü1", "en", 1, "same id", "same id"), (1000, "ü1", "en", 1, "same id", "same id")]
    found = {}
    for r in verified_rows(spark.createDataFrame(rows, COLUMNS).repartition(5), "seen", fanout).collect():
        found.setdefault((r.doc_id, r.leaf), []).append((r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified))
    assert {k: sorted(v) for k, v in found.items()} == expected(rows, fanout)


def test_one_row_empty_table_and_extra_columns(spark):
    one = spark.createDataFrame([(7, None, None, None, None, None)], COLUMNS)
    row = row_proofs(one.withColumnRenamed("seen", "position").withColumn("tree", one.doc_id)).first()
    assert row.leaf == row.received_leaf == row.subroot == row.root == leaf((7, None, None, None, None)) and row.levels == []
    assert verified_rows(one.limit(0), "seen").count() == 0

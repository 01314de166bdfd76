"""The trie of small conversations against one built in plain Python. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from aquaspark.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = {}, {}
    for conv, turns in sorted(conversations.items()):
        ends.setdefault(tuple(turns), []).append(conv)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        joined = ",".join(map(str, ends.get(node, [])))
        out.append((held[0], len(node), members[node[:-1]][0] if node else None, len(held), sum(n[:-1] == node for n in members if n),
                    sum(n not in parents for n in below), saved, hashlib.sha256(joined.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,longest,words", [(1, 9, 2), (2, 21, 1), (3, 4, 5)])
def test_trie_equals_a_plain_one(spark, seed, longest, words):
    draw = random.Random(seed)
    talk = {c: [(draw.choice(["user", "assistant", ""]) if words > 2 else "user", "é" * draw.randint(0, words)) for _ in range(draw.randint(0, longest))] for c in range(4090, 4160)}
    talk |= {c: talk[4100] for c in range(9000, 9030)} | {5: [("user", "é")] * 16, 6: [("user", "é")] * 8}
    rows = [(c, n, role or None, text or None) for c, turns in talk.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(4), spark.createDataFrame([(c,) for c in talk], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(talk)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "hello"), (1, 2, "user", "hello"), (None, 1, "user", "lost"), (2, 0, "", "")]
    frame = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "'x' as node", "2 as n")
    found = prefix_trie(frame).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected({1: [("", ""), ("user", "hello"), ("user", "hello")], 2: [("", "")]})
    assert prefix_trie(frame.limit(0)).count() == 0

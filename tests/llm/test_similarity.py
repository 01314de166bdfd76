"""Groups of similar texts against a comparison of all pairs, on texts that share common passages."""

from __future__ import annotations

import random

import pytest

from aquaspark.llm import similarity


def passages(draw: random.Random, n: int, of: int = 12) -> list[str]:
    """``n`` texts, each of ``of`` out of 24 common passages; every tenth text follows the one before it but for a few words."""
    common = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(20)) for _ in range(24)]
    texts = []
    for k in range(n):
        if k % 10 == 9:
            words = texts[-1].split(" ")
            for at in draw.sample(range(len(words)), k % 7):
                words[at] = "other"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(draw.sample(common, of)))
    return texts


def brute_force(texts: list[str]) -> list[int]:
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture
def verified(monkeypatch):
    """Numbers of pairs whose sets were compared."""
    seen, real = [], similarity._verified

    def counted(pairs, sets, percent):
        seen.append(pairs.count())
        return real(pairs, sets, percent)

    monkeypatch.setattr(similarity, "_verified", counted)
    return seen


def found(spark, texts):
    rows = similarity.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.component_id for r in sorted(rows)]


def test_common_passages_are_not_paired(spark, verified):
    texts = passages(random.Random(3), 600)
    assert found(spark, texts[:300]) == brute_force(texts[:300])
    small = sum(verified)
    verified.clear()
    assert found(spark, texts) == brute_force(texts)
    assert sum(verified) < 3 * small and sum(verified) < 10 * len(texts)


def test_passages_in_one_order(spark):
    """Texts of the same few passages in a fixed order, where many pairs are just above or below the limit."""
    draw = random.Random(8)
    common = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(draw.randint(3, 30))) for _ in range(14)]
    texts = [" ".join(common[i] for i in sorted(draw.sample(range(14), draw.randint(9, 12)))) for _ in range(250)]
    assert found(spark, texts) == brute_force(texts)

"""Language of whole texts by a string kernel.

Two texts are as alike as the byte n-grams (1 to 4 long) that both hold, over the geometric mean
of how many each holds. Landmark texts turn that kernel into a short feature vector (Nyström), and
kernel ridge regression of each language against the rest scores it. Both steps are matrix
products over batches of texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: n-grams are hashed to so many places.
PLACES = 1 << 14
#: Labelled texts learned from, per language, and landmarks among them.
SAMPLE = 300
LANDMARKS = 40
RIDGE = 0.1
BATCH = 256
NO_LANGUAGE = "und"

_LETTER = re.compile(r"[^\W\d_]")  # also matches some number signs, such as fractions


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def presence(text: str) -> np.ndarray:
    """Which places the n-grams of a text take; letter case and digits don't count."""
    data = np.frombuffer(re.sub(rb"[\s\d]+", b" ", b" " + text.lower().encode("utf-8", "surrogatepass") + b" "), np.uint8)
    held = np.zeros(PLACES, bool)
    for at in range(0, len(data), 1 << 20):
        part = data[at : at + (1 << 20) + 3].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for n in range(4):
            code = code[: len(part) - n] * np.uint32(0x01000193) + part[n:] + np.uint32(1)
            held[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)] = True
    return held


@dataclass
class LanguageModel:
    """Landmarks (places by landmark), their n-gram counts and each language's weights over the kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @staticmethod
    def kernel(held: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        a, b = held.astype(np.float32), landmarks.astype(np.float32)
        return a @ b.T / np.sqrt(np.maximum(1, a.sum(1))[:, None] * np.maximum(1, b.sum(1))[None])

    @classmethod
    def fit(cls, held: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
        languages = sorted(set(labels))
        chosen = np.concatenate([np.flatnonzero([x == name for x in labels])[:landmarks] for name in languages])
        marks = held[chosen]
        values, vectors = np.linalg.eigh(cls.kernel(marks, marks).astype(float))
        kept = values > 1e-6 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        features = np.column_stack([cls.kernel(held, marks) @ root, np.ones(len(held))])
        target = np.where(np.array(labels)[:, None] == np.array(languages)[None], 1.0, -1.0)
        share = 1 / np.array([labels.count(x) for x in labels])  # every language weighs the same
        left = features.T @ (features * share[:, None]) + ridge / len(held) * np.eye(features.shape[1])
        solved = np.linalg.solve(left, features.T @ (target * share[:, None]))
        return cls(languages, marks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))

    def scores(self, held: np.ndarray) -> np.ndarray:
        return self.kernel(held, self.landmarks) @ self.weights[:-1] + self.weights[-1]


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from about ``sample`` rows per language of ``labelled(key, text, lang)``, chosen by the key's hash; None without any.

    Only the sampled texts' n-gram places (2 KB each) reach the driver.
    """
    usable = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, sample / n)))])
    drawn = usable.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def places(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                [np.packbits(presence(t)).tobytes() for t in batch.column(2).to_pylist()], pa.binary())], ["key", "lang", "held"])

    rows = sorted((r["key"], r["lang"], bytes(r["held"])) for r in drawn.select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), "lang", "text").mapInArrow(places, "key string, lang string, held binary").collect())
    if not rows:
        return None
    held = np.unpackbits(np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(bool)
    return LanguageModel.fit(held, [r[1] for r in rows])


def predict_languages(texts: DataFrame, model: LanguageModel | None, kept: list[str], names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``kept`` of every row of ``texts`` with its language and score (``names``), which come from its column ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when there is no model.
    """
    def predict(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                found, scores = np.full(part.num_rows, NO_LANGUAGE, object), np.zeros(part.num_rows)
                some = [(i, t) for i, t in enumerate(part.column(len(kept)).to_pylist()) if t and model and has_letter(t)]
                if some:
                    made = model.scores(np.array([presence(t) for _, t in some]))
                    rows = [i for i, _ in some]
                    found[rows] = np.array(model.languages, object)[made.argmax(1)]
                    scores[rows] = np.clip((made.max(1) + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string()), pa.array(scores)],
                                                 [*kept, *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*kept).schema)
    return texts.select(*kept, F.col("text").alias("text to judge")).mapInArrow(predict, f"{schema}, `{names[0]}` string, `{names[1]}` double")


def held_out(key) -> F.Column:
    """A third of the keys, never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``documents(doc_id, text, lang)``.

    Learns from labelled rows that are not held out. Repeated rows each get theirs; a row without
    doc_id is neither held out nor learned from. An empty table gives an empty result, and without
    labelled rows every text is ``und``.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text", "lang")
    model = fit_languages(rows.where("not held_out and doc_id is not null").select(F.col("doc_id").alias("key"), "text", "lang"))
    return predict_languages(rows, model, ["doc_id", "held_out"])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents, whatever their source says."""
    return identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))

"""Finding credentials in whole texts with a trigram index in front of the regular expressions.

From each rule's regex a Boolean trigram query is derived: the trigrams that any match must hold.
Every block of texts gets an inverted index over those trigrams; a rule's query intersects the
postings, and only the texts left run the regex. A rule without mandatory trigrams, such as one
for long hexadecimal runs, scans every text.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Characters of text indexed together.
BLOCK_CHARS = 1_000_000

#: Alternatives that a run of literals may unfold to before it is closed.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds ``kind``; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Base rules, in the order of their kinds.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Further credentials with a fixed form.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def _strings(kind, value) -> set[str] | None:
    """All strings that a part of a regex can match, if they are few."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.BRANCH:
        sets = [_sequence_strings(part) for part in value[1]]
        return None if None in sets else set().union(*sets)
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence_strings(parts) -> set[str] | None:
    found = {""}
    for kind, value in parts:
        more = _strings(kind, value)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all must hold; a clause holds if a text has every trigram of one of its sets.

    Trigrams are in lower case, as the index is. No clause: any text may match.
    """
    clauses, run = [], {""}

    def close():
        if min(map(len, run)) >= 3:
            clauses.append(sorted({frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run}, key=sorted))

    def walk(parts):
        nonlocal run
        for kind, value in parts:
            more = _strings(kind, value)
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a in run for b in more}
                continue
            close()
            run = more if more is not None else {""}
            if kind is op.SUBPATTERN:
                walk(value[3])
                close()
                run = {""}
        return run

    walk(_parser.parse(pattern))
    close()
    return clauses


@lru_cache(maxsize=4)
def _prepared(rules: tuple[Rule, ...]):
    """Compiled rules with their queries, and a table from trigram code to its number plus one."""
    compiled = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
    grams = sorted({g for _, _, query in compiled for clause in query for some in clause for g in some})
    table = np.zeros(1 << 24, np.uint16)
    for n, gram in enumerate(grams):
        table[int.from_bytes(gram.encode("ascii"), "big")] = n + 1
    return compiled, {g: n for n, g in enumerate(grams)}, table


def trigram_postings(texts: list[str], table: np.ndarray, grams: int) -> list[np.ndarray]:
    """For each trigram of the table the numbers of the texts that hold it, ascending."""
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b"\0".join(raw) + b"\0\0", np.uint8).astype(np.uint32)
    starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    gram = table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
    at = np.flatnonzero(gram)
    pairs = np.unique(gram[at].astype(np.int64) * len(texts) + np.searchsorted(starts, at, "right") - 1 - len(texts))
    return np.split(pairs % len(texts), np.searchsorted(pairs, np.arange(1, grams) * len(texts)))


def candidates(query: list[list[frozenset[str]]], postings: list[np.ndarray], number: dict[str, int], texts: int) -> np.ndarray:
    """Texts that satisfy a trigram query."""
    left = np.arange(texts)
    for clause in query:
        either = np.zeros(texts, bool)
        for some in clause:
            hit = left
            for gram in some:
                hit = np.intersect1d(hit, postings[number[gram]], assume_unique=True)
            either[hit] = True
        left = left[either[left]]
    return left


def find_spans(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """(start, number of the rule, end) of every match in each text, in order."""
    compiled, number, table = _prepared(rules)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    postings = trigram_postings(texts, table, len(number))
    for n, (rule, regex, query) in enumerate(compiled):
        for i in candidates(query, postings, number, len(texts)):
            found[i] += [(m.start(), n, m.end()) for m in regex.finditer(texts[i]) if len(m[rule.group]) >= rule.least]
    return [sorted(spans) for spans in found]


def scan_secrets(documents: DataFrame, extra: tuple[Rule, ...] = EXTRA_RULES) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: spans as ``kind:start:end`` in code points, joined by commas.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base rules' matches and ``base_sha256`` is the
    digest of their joined spans; ``spans`` has those of ``extra`` too. A null or empty text has no
    span. Repeated rows each get their row; a null doc_id stays null; an empty table gives an empty result.
    """
    rules = BASE_RULES + extra
    kinds = [r.kind for r in rules]

    def scan(batches):
        for batch in batches:
            docs, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (chars < BLOCK_CHARS or end == at):
                    chars += len(texts[end])
                    end += 1
                rows = []
                for doc, spans in zip(docs[at:end], find_spans(texts[at:end], rules), strict=True):
                    said = [f"{kinds[n]}:{a}:{b}" for a, n, b in spans]
                    base = ",".join(s for s, (_, n, _) in zip(said, spans, strict=True) if n < len(BASE_RULES))
                    rows.append((doc, *(sum(n == k for _, n, _ in spans) for k in range(3)),
                                 hashlib.sha256(base.encode()).hexdigest(), ",".join(said)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (*[pa.int64()] * 4, pa.string(), pa.string()), strict=True)],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
                at = end

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in all documents, so that they can be masked before training."""
    return scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

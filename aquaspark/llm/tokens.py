"""Token ids of texts, by a tokenizer file, inside Spark tasks.

``encoder(path)`` gives one encoder per process. Files of byte-level BPE are read by a compiled
encoder several times faster than their own library; it gives the same ids, which the tests
compare. Every other file goes to its own library.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

#: Split pattern of byte-level BPE files that set ``use_regex``.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level files write printable bytes as themselves and the others as symbols from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class LibraryEncoder:
    """Ids from the tokenizer library (``.json`` or ``.model``), without added special tokens."""

    #: Whether ``offsets`` can tell where tokens begin.
    splices = False

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            self._ids = sentencepiece.SentencePieceProcessor(model_file=path).encode
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda text: model.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self._ids(text), "<u4")


class ByteLevelEncoder:
    """Byte-level BPE; the same ids as the library gives, with the byte offset of each token."""

    splices = True

    def __init__(self, vocabulary: dict[str, int], specials: dict[str, int], path: str):
        import tiktoken

        self._path, self._library = path, None
        byte = _byte_of_symbol()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in specials}
        self._model = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=specials)
        self._bytes = np.zeros(max([*ranks.values(), *specials.values()]) + 1, np.int64)
        self._opens = np.zeros(len(self._bytes), bool)
        self._first, self._last = np.zeros(len(self._bytes), np.uint8), np.zeros(len(self._bytes), np.uint8)
        self._joined = np.zeros((256, 256), bool)  # pairs of bytes that some token holds side by side
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in specials.items())]:
            self._bytes[i] = len(token)
            self._opens[i] = token[:1] == b" " and token[1:2].isalnum()
            self._first[i], self._last[i] = token[0], token[-1]
            data = np.frombuffer(token, np.uint8)
            self._joined[data[:-1], data[1:]] = True

    @classmethod
    def of_file(cls, path: str) -> ByteLevelEncoder | None:
        """None unless ids follow the order of merges and texts split as BYTE_LEVEL_SPLIT says."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space", True):
            return None
        if not split.get("use_regex", True) or spec.get("normalizer") or model.get("dropout") or model.get("ignore_merges"):
            return None
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            return None
        joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [model["vocab"][token] for token in joined]
        return cls(model["vocab"], {t["content"]: t["id"] for t in added}, path) if order == sorted(set(order)) else None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._model.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the compiled split pattern gives up on about a million white-space characters in a row
            self._library = self._library or LibraryEncoder(self._path)
            return self._library.encode(text)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte at which each token begins, and the end."""
        return np.append(0, np.cumsum(self._bytes[ids]))

    def stands_alone(self, ids: np.ndarray) -> np.ndarray:
        """Before which tokens the text can be cut without changing any token.

        Those that begin with a space and a letter or digit, as the text splits there whatever precedes;
        and, between characters beyond ASCII, those before which two bytes meet that no token joins.
        """
        first, last = self._first[ids], np.append(np.uint8(0), self._last[ids])[:-1]
        return self._opens[ids] | ((first >= 0xC0) & (last >= 0x80) & ~self._joined[last, first])


@lru_cache(maxsize=4)
def encoder(path: str) -> LibraryEncoder | ByteLevelEncoder:
    """The process's encoder for a tokenizer file, which every executor must find at ``path``."""
    return (path.endswith(".json") and ByteLevelEncoder.of_file(path)) or LibraryEncoder(path)

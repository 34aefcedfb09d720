"""Token ids of whole text columns by a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kestrel.llm.words import span_hashes, text_bytes


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON, which the driver sends to the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return dict(zip([b for b in range(256) if b not in shown], map(chr, range(256, 512))))


def _class(*bytes_) -> np.ndarray:
    return np.isin(np.arange(256), bytes_)


_LETTER = _class(*string.ascii_letters.encode())
_MARK = _class(*string.punctuation.replace("'", "").encode())
_SPACE = _class(*range(9, 14), *range(28, 33))
#: First bytes of the characters outside ASCII that may be white space.
_WIDE_SPACE = _class(0xC2, 0xE1, 0xE2, 0xE3)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer always ends a token, whatever stands around: before the space of ``" word"``,
    and between a letter and a punctuation mark."""
    now, before, after = data[1:-1], data[:-2], data[2:]
    out = np.zeros(len(data), bool)
    out[1:-1] = (now == 32) & ~_SPACE[after] & ~(_WIDE_SPACE[after] & (_SPACE[before] | (before >= 0x80)))
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented Latin letters
    out[1:] |= letter[:-1] & _MARK[data[1:]]
    return out


class TextEncoder:
    """Encodes Arrow text columns, each distinct word once.

    Under a byte-level tokenizer the ids of ``" word"`` hold wherever it
    stands, so texts are cut there and only words not met before reach the
    tokenizer. Words are remembered by a 64-bit hash, ``max_words`` at most.
    Under other kinds of tokenizers every text is encoded as it is.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 2_000_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not spec.get("normalizer")
                        and spec["model"]["type"] == "BPE")
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.by_word else None
        self.model, self.letters, self.max_words = self.tokenizer.model, _byte_letters(), max_words
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.at = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _word(self, word: str) -> list[int]:
        if word[:1] == " " and word[1:].isalpha():  # one piece; a letter is its bytes in the tokenizer's alphabet
            letters = word[1:] if word.isascii() else word[1:].encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize("Ġ" + letters)]
        return [t.id for piece, _ in self.split(word) for t in self.model.tokenize(piece)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's offsets in them. Null counts as empty."""
        if not self.by_word:
            texts = pc.fill_null(texts, "").to_pylist()
            return _joined([e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)])
        data, offsets = text_bytes(texts)
        if len(self.known) > self.max_words:
            self._forget()
        cut = _cuts(data) if len(data) else np.zeros(0, bool)
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        words, first, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        new = ~np.isin(words, self.known, assume_unique=True)
        whole = data.tobytes()
        ids, at = _joined([self._word(whole[a:b].decode()) for a, b in zip(start[first[new]], end[first[new]])])
        self.slot = np.concatenate([self.slot, len(self.at) - 1 + np.arange(len(at) - 1)])
        self.at = np.concatenate([self.at, self.at[-1] + at[1:]])
        self.ids = np.concatenate([self.ids, ids])
        self.known = np.concatenate([self.known, words[new]])
        order = np.argsort(self.known)
        self.known, self.slot = self.known[order], self.slot[order]
        slot = self.slot[np.searchsorted(self.known, words)][word]
        size = np.diff(self.at)[slot]
        to = np.concatenate([[0], np.cumsum(size)])
        out = self.ids[np.repeat(self.at[slot] - to[:-1], size) + np.arange(to[-1])]
        return out, to[np.searchsorted(start, offsets)]


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(at[-1])), at


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's own."""
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))

"""Whole texts to token ids, with a memory of pieces seen before.

Most words of a corpus repeat. Where a tokenizer drops white space and splits lower-case
words by a pattern, Arrow does the splitting, and each worker keeps the ids of recent
pieces, so that the tokenizer's model only sees new ones. Words with characters beyond
Latin-1, and all texts of other tokenizers, take the tokenizer's full path.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces and words that one worker remembers (about 200 bytes each).
MAX_REMEMBERED = 400_000
# Printable Latin-1 characters: case and normal form of each one stand by themselves.
_LATIN_WORD = "^[!-~¡-ÿ]+$"
_PROBE = ("Don't WE'LL it's 12,5% (a_b)--x. " + "".join(map(chr, range(0x21, 0x7F)))
          + " " + " ".join(chr(c) + "a" + chr(c) for c in range(0xA1, 0x100)))


def _as_bytes(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


class _Pieces(dict):
    """Token ids of a piece that the pattern has split off, in lower case."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        # byte-level tokenizers write each byte as a printable character
        kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        moved = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in kept)}
        self.spelling = [chr(moved.get(b, b)) for b in range(256)]

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else "".join([self.spelling[b] for b in piece.encode()])
        ids = self[piece] = _as_bytes([t.id for t in self.tokenize(spelled)]) if piece else b""
        return ids


class _Words(dict):
    """Token ids of a word by the tokenizer's full path."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)
        self.pieces = _Pieces(self.tokenizer.model)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(added)
        self.by_word = (not self._ids(" \n") and
                        self._ids("one, two\nthree") == sum(map(self._ids, ("one,", "two", "three")), []))
        self.pattern = self._checked_pattern() if self.by_word else None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _checked_pattern(self) -> str | None:
        """The tokenizer's splitting pattern, if it gives the tokenizer's ids for all of Latin-1."""
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}
        patterns = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", [steps])
                    if "Regex" in s.get("pattern", {})]
        if len(patterns) != 1:
            return None
        probe = pa.array(_PROBE.split())
        same = self._split(probe, patterns[0]).to_pylist() == [self.words[w] for w in probe.to_pylist()]
        return patterns[0] if same else None

    def _split(self, words: pa.Array, pattern: str) -> pa.Array:
        """The ids of each word of Latin-1 characters."""
        spaced = pc.replace_substring_regex(pc.utf8_lower(words), pattern, r"\0 ")
        return self._joined(pc.split_pattern(spaced, " "), self.pieces)

    @staticmethod
    def _joined(lists: pa.ListArray, known) -> pa.Array:
        """For each list of strings, their ids in one; ``known`` has the ids of a string, or
        takes an array of different strings and gives that of their ids."""
        parts = lists.flatten().dictionary_encode()
        if isinstance(known, dict):
            ids = pa.array([known[p] for p in parts.dictionary.to_numpy(zero_copy_only=False)], pa.binary())
        else:
            ids = known(parts.dictionary)
        coded = ids.take(parts.indices)
        ends = np.frombuffer(coded.buffers()[1], np.int32, len(coded) + 1) if len(coded) else np.zeros(1, np.int32)
        before = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists),
                                           [None, pa.py_buffer(ends[before]), coded.buffers()[2]])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if self.pattern is None:
            return pa.array([self.words[w] for w in words.to_pylist()], pa.binary())
        plain = pc.match_substring_regex(words, _LATIN_WORD)
        if self.special:
            plain = pc.and_not(plain, pc.match_substring_regex(words, self.special))
        others = [self.words[w] for w in words.filter(pc.invert(plain)).to_pylist()]
        ids = pa.concat_arrays([self._split(words.filter(plain), self.pattern), pa.array(others, pa.binary())])
        mask = plain.to_numpy(zero_copy_only=False)
        place = np.where(mask, np.cumsum(mask) - 1, mask.sum() + np.cumsum(~mask) - 1)
        return ids.take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (null: none) one after another, and where each text's ids
        begin, with the end of the last one appended."""
        texts = pc.fill_null(texts, "")
        if self.by_word:
            words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            coded = self._joined(words, self._word_ids)
        else:
            coded = pa.array([_as_bytes(self._ids(t)) for t in texts.to_pylist()], pa.binary())
        for memory in (self.words, self.pieces):
            if len(memory) > MAX_REMEMBERED:
                memory.clear()
        starts = np.frombuffer(coded.buffers()[1], np.int32, len(coded) + 1).astype(np.int64) // 4
        data = coded.buffers()[2]
        ids = np.frombuffer(data, "<u4", starts[-1]) if starts[-1] else np.zeros(0, np.uint32)
        return ids, starts


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for ``path``; its memory lasts from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]

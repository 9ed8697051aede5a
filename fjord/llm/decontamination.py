"""Benchmark decontamination with a suffix automaton over the benchmark's words.

The automaton knows every run of consecutive words of every item. A document's words are
streamed through it once; after each word it knows the longest run, ending there, that
occurs in an item. So one pass finds all shared windows, whatever the number of items.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.llm.frames import new_folder, saved, text_slices

# Words of benchmark items that one automaton holds (about 1 kB each); a larger benchmark
# is matched in several passes.
MAX_AUTOMATON_WORDS = 200_000
# A document with a larger share of its words in shared windows is dropped as a whole.
MAX_COVERAGE = 0.5

# Words are runs of digits, ASCII letters in either case, and all characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in lower case (ASCII letters only), as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def _table() -> bytes:
    table = bytearray(range(256))
    for b in range(128):
        c = chr(b)
        table[b] = b if c.isdigit() or c.islower() else ord(c.lower()) if c.isupper() else 32
    return bytes(table)


_TABLE = _table()


class ItemAutomaton:
    """All runs of consecutive words of some items, each item a list of words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends: dict[int, set[str]] = defaultdict(set)
        short: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                if len(words) >= window:
                    ends[state].add(name)
            if 0 < len(words) < window:
                short[state].add((len(words), name))
        # A state's window state holds the last `window` words of its runs. Items with the
        # window are those with a run that ends in a state below it.
        self.holder = [0] * len(self.next)
        self.items: dict[int, frozenset[str]] = defaultdict(frozenset)
        self.short: dict[int, tuple[tuple[int, str], ...]] = {}
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__):
            up = self.link[state]
            if self.size[state] >= window:
                self.holder[state] = state if self.size[up] < window else self.holder[up]
                self.items[self.holder[state]] |= ends.get(state, frozenset())
            if found := (*self.short.get(up, ()), *short.get(state, ())):
                self.short[state] = found
        self.least = min([window, *(n for x in short.values() for n, _ in x)])

    def _new(self, size: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` with ``word`` added."""
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        made = None if known is not None else self._new(self.size[last] + 1, 0, {})
        at = last
        while made is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = made
            at = self.link[at]
        if at < 0:
            return made
        target = self.next[at][word]
        if self.size[target] != self.size[at] + 1:
            twin = self._new(self.size[at] + 1, self.link[target], dict(self.next[target]))
            self.link[target] = twin
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = twin
                at = self.link[at]
            target = twin
        if made is None:
            return target
        self.link[made] = target
        return made

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``words`` inside shared windows (first, end), and the items sharing."""
        follow, link, size, least = self.next, self.link, self.size, self.least
        root, state, length = follow[0], 0, 0
        stretches: list[tuple[int, int]] = []
        items: set[str] = set()
        for i, word in enumerate(words):
            if word not in root:
                state = length = 0
                continue
            while word not in follow[state]:
                state = link[state]
                length = size[state]
            state = follow[state][word]
            length += 1
            if length < least:
                continue
            found = 0
            if length >= self.window:
                found = self.window
                items |= self.items[self.holder[state]]
            for n, item in self.short.get(state, ()):
                if n <= length:
                    found = max(found, n)
                    items.add(item)
            if found:
                first = i + 1 - found
                while stretches and stretches[-1][1] >= first:
                    first = min(first, stretches.pop()[0])
                stretches.append((first, i + 1))
        return stretches, items


def cut_words(text: str, stretches: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches of its words; a line break takes their place."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in stretches:
        kept.append(text[at:places[first][0]].rstrip())
        at = places[end - 1][1]
    return "\n".join([*kept, text[at:].lstrip()]).strip("\n")


def _automata(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[ItemAutomaton]:
    """Automata of at most ``MAX_AUTOMATON_WORDS`` words each (or one item), one at a time."""
    block, held = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = split_words(row[1])
        if block and held + len(words) > MAX_AUTOMATON_WORDS:
            yield ItemAutomaton(block, window)
            block, held = [], 0
        block.append((row[0] or "", words))
        held += len(words)
    yield ItemAutomaton(block, window)


_FOUND = [T.StructField("n_words", T.LongType()),
          T.StructField("shared", T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()),
                                                            T.StructField("end", T.IntegerType())]))),
          T.StructField("items", T.ArrayType(T.StringType()))]
_ARROW = [pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with n_words, ``shared`` (stretches of words, counted from 0,
    inside windows that occur in ``benchmark``) and ``items`` (sorted ids of those items).

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.
    Null and empty texts have no words. Repeated items count once. Columns of these names
    are replaced.
    """
    return _scanned(docs, benchmark, window, id_col, text_col, lambda batches: batches)


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int, id_col: str, text_col: str,
             finish: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]) -> DataFrame:
    """What :func:`find_benchmark_text` finds, passed through ``finish`` in the same Python worker:
    a second worker for each running task would hold as much memory again."""
    kept = [c for c in docs.columns if c not in {f.name for f in _FOUND}]
    found = docs.select(*kept).withColumns({"n_words": F.lit(0).cast("long"),
                                            "shared": F.array().cast(_FOUND[1].dataType),
                                            "items": F.array().cast("array<string>")})
    schema = T.StructType([*docs.select(*kept).schema.fields, *_FOUND])
    at = kept.index(text_col)
    scan = None
    for automaton in _automata(benchmark, window, id_col, text_col):
        if scan:
            found = saved(found.mapInArrow(scan, schema), new_folder(docs.sparkSession, "shared_text"))
        known = docs.sparkSession.sparkContext.broadcast(automaton)

        def scan(batches: Iterable[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for rows in text_slices(batches, at):
                out = []
                for text, shared, items in zip(rows.column(at).to_pylist(), *(
                        rows.column(len(kept) + i).to_pylist() for i in (1, 2))):
                    words = split_words(text)
                    stretches, sharing = known.value.match(words)
                    if shared:
                        stretches = _merged([*stretches, *((s["first"], s["end"]) for s in shared)])
                    out.append((len(words), stretches, sorted(sharing.union(items))))
                columns = list(zip(*out))
                columns[1] = [[{"first": a, "end": b} for a, b in s] for s in columns[1]]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:len(kept)], *map(pa.array, columns, _ARROW)], names=schema.names)

    return found.mapInArrow(lambda batches: finish(scan(batches)), schema)


def _merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(stretches):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                          id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``docs`` without text shared with ``benchmark``: a document is dropped if more than
    ``MAX_COVERAGE`` of its words are shared, else the shared stretches are cut out. Other
    documents, null texts included, stay as they are."""
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            names = rows.schema.names
            at, n_words, shared = map(names.index, (text_col, "n_words", "shared"))
            texts, kept = rows.column(at).to_pylist(), []
            for i, stretches in enumerate(rows.column(shared).to_pylist()):
                hit = sum(s["end"] - s["first"] for s in stretches)
                if hit:
                    texts[i] = cut_words(texts[i], [(s["first"], s["end"]) for s in stretches])
                kept.append(hit <= MAX_COVERAGE * rows.column(n_words)[i].as_py())
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(rows.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(kept, pa.bool_()))

    return _scanned(docs, benchmark, window, id_col, text_col, clean).select(*docs.columns)

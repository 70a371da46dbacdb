"""Benchmark decontamination: find and cut passages that documents share with test items.

The items' words go into one generalised suffix automaton.  Documents are streamed through it word
by word; after each word the automaton knows the longest run of words, ending there, that occurs
in some item.  Whenever that run is as long as a window, the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.rows import with_result
from demandcast.llm.tables import corpus_table
from demandcast.llm.text_arrays import Texts, Words, text_slices, words_of

WINDOW_WORDS = 13
MIN_COVERAGE = 0.05
#: Words of items in one automaton.  More items go into further automata, used one after another.
AUTOMATON_WORDS = 1_000_000
FILTER_BITS = 20


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of test items."""

    def __init__(self, window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[tuple[str, list[int]]] = []
        self.marks: dict[int, dict[int, set[str]]] = {}

    def add(self, item_id: str, words: list[bytes], hashes: np.ndarray) -> None:
        ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        self.items.append((item_id, ids))
        self.hashes = np.union1d(getattr(self, "hashes", np.zeros(0, np.uint64)), hashes)
        last = 0
        for word in ids:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._new(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            other = self.next[last][word]
            self.link[state] = other if self.length[other] == self.length[last] + 1 else self._split(last, word, other)
        return state

    def _new(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, other: int) -> int:
        """A state for the shorter runs of ``other``, which now end in more places."""
        state = self._new(self.length[last] + 1, dict(self.next[other]))
        self.link[state], self.link[other] = self.link[other], state
        while last >= 0 and self.next[last].get(word) == other:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def finish(self) -> ItemAutomaton:
        """Mark the states of all windows with their items, after the last item was added."""
        for item_id, ids in self.items:
            size = min(self.window, len(ids))
            for at, (state, _) in enumerate(self.matches(ids)):
                if at + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.marks.setdefault(state, {}).setdefault(size, set()).add(item_id)
        self.shortest = min((len(ids) for _, ids in self.items), default=self.window)
        self.shortest = min(self.shortest, self.window)
        self.items = []
        # The nearest marked state on each state's way to the root, shorter states first.
        self.marked = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.marks else self.marked[self.link[state]]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes & np.uint64((1 << FILTER_BITS) - 1)] = True
        return self

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run ending there that items hold."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.next[state].get(word)
            if following is not None:
                state, length = following, length + 1
            yield state, length

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(position of its last word, words, items) of each window found."""
        for at, (state, length) in enumerate(self.matches(words)):
            state = self.marked[state]
            while state > 0:
                for size, items in self.marks[state].items():
                    if size <= length:
                        yield at, size, items
                state = self.marked[self.link[state]]

    def find(self, texts: Texts, words: Words, hit: np.ndarray, items: dict[int, set[str]]) -> None:
        """Set ``hit`` for the words of all windows in ``texts``, and note the items by text."""
        known = np.zeros(len(words.hashes) + 1, bool)
        known[:-1] = self.filter[words.hashes & np.uint64((1 << FILTER_BITS) - 1)]
        maybe = np.flatnonzero(known)
        at = np.minimum(np.searchsorted(self.hashes, words.hashes[maybe]), len(self.hashes) - 1)
        known[maybe] = self.hashes[at] == words.hashes[maybe]
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        firsts = words.first_of_text[:-1][np.diff(words.first_of_text) > 0]
        begins[firsts] = known[firsts]
        begins = np.flatnonzero(begins)
        ends = np.minimum(np.flatnonzero(~known)[np.searchsorted(np.flatnonzero(~known), begins)],
                          np.append(firsts, len(words.hashes))[np.searchsorted(firsts, begins, "right")])
        long = ends - begins >= self.shortest
        for b, e in zip(begins[long].tolist(), ends[long].tolist()):
            run = [self.vocabulary.get(texts.data[s:t].tobytes().lower(), -1)
                   for s, t in zip(words.starts[b:e].tolist(), words.ends[b:e].tolist())]
            text = None
            for last, size, found in self.hits(run):
                if text is None:
                    text = int(np.searchsorted(words.first_of_text, b, "right")) - 1
                hit[b + last + 1 - size:b + last + 1] = True
                items.setdefault(text, set()).update(found)


def item_automata(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> list:
    """Broadcast automata over all items, each of AUTOMATON_WORDS words at most (or one item).

    The driver holds one automaton at a time.  Items without words have no windows.
    """
    context, out = items.sparkSession.sparkContext, []
    automaton, held = ItemAutomaton(window), 0
    for row in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        for texts in text_slices(pa.array([row[1]], pa.string())):
            words = words_of(texts)
            if len(words.hashes) == 0:
                continue
            if held and held + len(words.hashes) > AUTOMATON_WORDS:
                out.append(context.broadcast(automaton.finish()))
                automaton, held = ItemAutomaton(window), 0
            held += len(words.hashes)
            automaton.add(row[0] or "", [texts.data[s:e].tobytes().lower() for s, e in zip(words.starts, words.ends)],
                          words.hashes)
    return [*out, context.broadcast(automaton.finish())] if held else out


def _without(data: np.ndarray, words: Words, hit: np.ndarray, begin: int, end: int, first: int, last: int) -> str:
    """One text (bytes begin:end, words first:last) without the passages of its hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:last].astype(np.int8), [0]]))) + first
    parts = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        parts.append(data[begin:words.starts[a]].tobytes())
        begin = int(words.ends[b - 1])
    parts.append(data[begin:end].tobytes())
    return b"".join(parts).decode("utf-8", "replace")


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS,
                       min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Return (row, result) for every row of ``docs``, in ``row`` with its columns as they are.

    ``result`` holds ``n_words``; ``n_hit``, the words inside any window of ``window`` consecutive
    item words (a shorter item is one window); ``items``, the sorted ids of the items with such
    windows; ``contaminated``, whether hit words make up ``min_coverage`` of the text or more; and
    ``clean_text``, for a text with hit words what is left without their passages, else null.
    Null and empty texts have no words and are clean; so is everything if there are no items.
    Repeated items count once by id; an item without id is listed as an empty string.
    """
    automata = item_automata(items, window)

    def judge(column: pa.Array) -> Iterator[pa.StructArray]:
        for texts in text_slices(column):
            words = words_of(texts)
            hit, found = np.zeros(len(words.hashes), bool), {}
            for automaton in automata:
                automaton.value.find(texts, words, hit, found)
            first = words.first_of_text
            n_words = np.diff(first)
            total = np.concatenate([[0], np.cumsum(hit)])
            n_hit = total[first[1:]] - total[first[:-1]]
            contaminated = (n_hit > 0) & (n_hit >= min_coverage * n_words - 1e-9)
            clean = [None] * len(texts)
            for i in np.flatnonzero(n_hit).tolist():
                clean[i] = _without(texts.data, words, hit, texts.offsets[i], texts.offsets[i + 1], first[i], first[i + 1])
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array([sorted(found.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                 pa.array(contaminated), pa.array(clean, pa.string())],
                ["n_words", "n_hit", "items", "contaminated", "clean_text"])

    return with_result(docs, text_col, judge, "n_words long, n_hit long, items array<string>, contaminated boolean, clean_text string")


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """``docs`` without the contaminated ones; takes the settings of ``find_contamination``."""
    return find_contamination(docs, items, **settings).where("not result.contaminated").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, hit words and items of every document, and whether it is contaminated."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, corpus_table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "result.n_words", "result.n_hit", F.size("result.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("result.items", ","), 256).alias("items_sha256"), "result.contaminated")

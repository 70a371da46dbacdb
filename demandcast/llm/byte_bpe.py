"""Byte-level BPE encoding and decoding, by replaying the merges over a whole batch's words.

The distinct words of a batch are laid end to end as bytes.  An inverted index leads from each
token pair to its positions in all words.  The merges are then replayed in rank order: each takes
its positions from the index, joins the pairs there and re-files only the pairs beside them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from demandcast.llm.merge_table import NO_MERGE, MergeTable, every_other
from demandcast.llm.rows import with_result
from demandcast.llm.tables import corpus_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's own texts were split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 500
KNOWN_PARTS = 100_000


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines ``base64(token) rank``."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes many words at once under one vocabulary of ranked byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.table = MergeTable(list(ranks), list(ranks.values()), list(ranks.values()))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, end to end, and where each word's begin."""
        whole = [self.ranks.get(w, -1) for w in words]
        sizes = np.array([len(w) if i < 0 else 0 for w, i in zip(words, whole)], np.int64)
        data = np.frombuffer(b"".join(w for w, i in zip(words, whole) if i < 0), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        ids, alive = self._replay(self.byte_ids[data], word)
        ids, word = ids[alive], word[alive]
        single = np.flatnonzero(np.array(whole) >= 0)
        ids = np.concatenate([ids, np.array(whole, np.int32)[single]])
        word = np.concatenate([word, single])
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def _replay(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``ids`` in rank order; returns them and which positions still begin a token."""
        n = len(ids)
        following, before = np.arange(1, n + 2), np.arange(-1, n)
        alive = np.ones(n, bool)
        rank, merged = np.full(n + 1, NO_MERGE, np.int32), np.zeros(n + 1, np.int32)
        if n > 1:
            inner = np.flatnonzero(word[1:] == word[:-1])
            rank[inner], merged[inner] = self.table.find(ids[inner], ids[inner + 1])
        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def file(positions: np.ndarray) -> None:
            """Add the pairs at ``positions`` to the index under their ranks."""
            positions = positions[rank[positions] < NO_MERGE]
            if len(positions) > 1:
                positions = positions[np.argsort(rank[positions], kind="stable")]
                ranks = rank[positions]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                edges = [0, *cuts.tolist(), len(positions)]
                for r, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
                    if r not in index:
                        heapq.heappush(queue, r)
                    index[r].append(positions[a:b])
            elif len(positions):
                r = int(rank[positions[0]])
                if r not in index:
                    heapq.heappush(queue, r)
                index[r].append(positions)

        file(np.arange(n))
        while queue:
            now = heapq.heappop(queue)
            filed = index.pop(now)
            pairs = filed[0] if len(filed) == 1 else np.sort(np.concatenate(filed))
            pairs = pairs[rank[pairs] == now]
            if len(pairs) > 1:
                new = np.ones(len(pairs), bool)
                new[1:] = pairs[1:] != pairs[:-1]
                pairs = pairs[new]
                if self.table.merges_on[merged[pairs]].any():
                    first = np.ones(len(pairs), bool)
                    first[1:] = word[pairs[1:]] != word[pairs[:-1]]
                    file(pairs[~first])
                    pairs = pairs[first]
                else:
                    pairs = pairs[every_other(pairs, following[pairs])]
            if not len(pairs):
                continue
            right = following[pairs]
            after = following[right]
            ids[pairs] = merged[pairs]
            alive[right], rank[right] = False, NO_MERGE
            following[pairs], before[after] = after, pairs
            touched = np.concatenate([pairs, before[pairs]])
            touched = touched[touched >= 0]
            beside = following[touched]
            rank[touched] = NO_MERGE
            inside = beside < n
            touched, beside = touched[inside], beside[inside]
            inside = word[touched] == word[beside]
            touched, beside = touched[inside], beside[inside]
            rank[touched], merged[touched] = self.table.find(ids[touched], ids[beside])
            file(np.sort(touched))
        return ids, alive


class KnownParts:
    """Token ids of the parts of texts between spaces, each part encoded once.

    A single space between two other characters that aren't white space always begins a word, so
    the parts there can be split into words by themselves.  A text with a space beside other white
    space is one part.  The first part of a text has no space before it and a key of its own.
    """

    def __init__(self, replay: MergeReplay, pattern: str):
        self.replay, self.split = replay, regex.compile(pattern).findall
        self.index: defaultdict[str | tuple[str], int] = defaultdict(count().__next__)
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.open = np.zeros(0, bool)

    def encode(self, texts: list[str]) -> pa.ListArray:
        used = [self._parts(text.split(" ")) for text in texts]
        self._learn()
        for i, parts in enumerate(used):
            if self.open[parts].any():
                used[i] = np.array([self.index[(texts[i],)]])
        self._learn()
        return pa.ListArray.from_arrays(*map(pa.array, ragged(used, self.ids, self.first)))

    def _parts(self, parts: list[str]) -> np.ndarray:
        parts[0] = (parts[0],)
        return np.fromiter(map(self.index.__getitem__, parts), np.int64, len(parts))

    def _learn(self) -> None:
        """Encode the parts that are new in the index."""
        new = list(self.index)[len(self.open):]
        if not new:
            return
        words: defaultdict[str, int] = defaultdict(count().__next__)
        used = [np.fromiter(map(words.__getitem__, self.split(p[0] if type(p) is tuple else " " + p)), np.int64) for p in new]
        offsets, ids = ragged(used, *self.replay.encode([w.encode() for w in words]))
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.concatenate([self.first, offsets[1:] + self.first[-1]])
        self.open = np.concatenate([self.open, [type(p) is str and (not p or p[0].isspace() or p[-1].isspace())
                                                or type(p) is tuple and p[0][-1:].isspace() for p in new]])


def ragged(used: list[np.ndarray], ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of the lists made of the entries ``used`` names, end to end.

    Entry k is ``ids[first[k]:first[k + 1]]``.
    """
    entries = np.concatenate(used)
    sizes = first[entries + 1] - first[entries]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    flat = ids[np.repeat(first[entries] - ends[:-1], sizes) + np.arange(ends[-1])]
    return ends[np.concatenate([[0], np.cumsum([len(u) for u in used])])].astype(np.int32), flat


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return (row, result) for every row of ``docs``; ``result.ids`` are the text's token ids.

    Each match of ``pattern`` is encoded by itself, without special tokens.  Null and empty texts
    have no tokens.  The file is read on the driver and sent to the tasks.
    """
    replay = docs.sparkSession.sparkContext.broadcast(MergeReplay(read_ranks(rank_file)))

    def judge(column: pa.Array) -> Iterator[pa.StructArray]:
        known = KnownParts(replay.value, pattern)
        for begin in range(0, len(column), TEXTS_AT_ONCE):
            if len(known.index) > KNOWN_PARTS:
                known = KnownParts(replay.value, pattern)
            yield pa.StructArray.from_arrays([known.encode([t or "" for t in column.slice(begin, TEXTS_AT_ONCE).to_pylist()])], ["ids"])

    return with_result(docs, text_col, judge, "ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add the bytes that ``result.ids`` of an ``encode_texts`` result stand for, as ``decoded``.

    Ids outside the vocabulary raise a KeyError; a null list decodes to nothing.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast({i: t for t, i in read_ranks(rank_file).items()})
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            result = batch.column("result")
            lists = result.field(result.type.get_field_index("ids"))
            decoded = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    return encoded.mapInArrow(run, schema)


def encoding_digests(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded bytes, of each encoded document."""
    ids = F.col("result.ids")
    encoded = encoded.select(F.struct("row.doc_id").alias("row"), "result")  # the texts needn't go along
    return decode_ids(encoded, rank_file).select(
        "row.doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document.  ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoding_digests(encode_texts(docs, rank_file), rank_file)

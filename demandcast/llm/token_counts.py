"""Token counts of a SentencePiece BPE vocabulary, by rank-synchronous merging of arrays.

A batch's distinct words are laid end to end in one array of symbols.  In each round every word
merges its lowest-ranked pair, all words at once; the symbols left at the end are counted.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.merge_table import NO_MERGE, MergeTable, every_other
from demandcast.llm.rows import with_result
from demandcast.llm.tables import corpus_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TEXTS_AT_ONCE = 1000
KNOWN_WORDS = 400_000


class PieceCounter:
    """Counts the pieces of words under a BPE vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        _, ranks = np.unique(-scores, return_inverse=True)
        self.table = MergeTable(pieces, ids, ranks.tolist())
        self.symbols = np.full(0x110000, -1, np.int32)
        for piece, i in zip(pieces, ids):
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        neighbours = {ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(neighbours), np.int64)

    def count(self, words: list[str]) -> np.ndarray:
        """Pieces of each word; a character outside the vocabulary counts its UTF-8 bytes."""
        sizes = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbols = self.symbols[codes]
        word = np.repeat(np.arange(len(words)), sizes)
        bytes_of = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        total = np.bincount(word, np.where(symbols < 0, bytes_of, 0), len(words)).astype(np.int64)
        # No piece holds these two characters side by side, so no merge ever crosses them.
        keys = codes[:-1] << 32 | codes[1:]
        apart = self.neighbours[np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)] != keys
        begins = np.ones(len(codes), bool)
        begins[1:] = apart | (word[1:] != word[:-1])
        known = symbols >= 0
        return total + self._merged(symbols[known], np.cumsum(begins)[known], word[known], len(words))

    def _merged(self, symbols: np.ndarray, part: np.ndarray, word: np.ndarray, n_words: int) -> np.ndarray:
        """Symbols left in each word once nothing in any of its parts merges any more."""
        total = np.zeros(n_words, np.int64)
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        merged = np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(part[1:] == part[:-1])
        rank[inner], merged[inner] = self.table.find(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = lowest == NO_MERGE
            if done.any():
                total += np.bincount(word[done], minlength=n_words)
                symbols, part, word, rank, merged, lowest = (x[~done] for x in (symbols, part, word, rank, merged, lowest))
                if not len(symbols):
                    break
            pairs = np.flatnonzero(rank == lowest)
            first = np.ones(len(pairs), bool)
            first[1:] = part[pairs[1:]] != part[pairs[:-1]]
            one_only = np.zeros(part[-1] + 1, bool)
            one_only[part[pairs[self.table.merges_on[merged[pairs]]]]] = True
            pairs = pairs[np.where(one_only[part[pairs]], first, every_other(pairs, pairs + 1))]
            symbols[pairs] = merged[pairs]
            keep = np.ones(len(symbols), bool)
            keep[pairs + 1] = False
            pairs = np.cumsum(keep)[pairs] - 1
            symbols, part, word, rank, merged = (x[keep] for x in (symbols, part, word, rank, merged))
            changed = np.zeros(len(symbols) + 1, bool)
            changed[pairs] = changed[pairs - 1] = True
            touched = np.flatnonzero(changed[:-1])
            rank[touched] = NO_MERGE
            touched = touched[touched + 1 < len(symbols)]
            touched = touched[part[touched] == part[touched + 1]]
            rank[touched], merged[touched] = self.table.find(symbols[touched], symbols[touched + 1])
        return total


def _words(text: str) -> list[str]:
    """Cut a text before its runs of spaces; one space before each word is left out."""
    text = text.replace(SPACE, " ")
    if text[:1] != " " and "  " not in text:
        return text.split(" ") if text else []
    return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]


def token_counts(docs: DataFrame, model_file: str, text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Return (row, result) for every row of ``docs``, in ``row`` with its columns as they are.

    ``result`` holds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of
    the text under the vocabulary in ``model_file``, without begin or end tokens.  Null counts as
    an empty text, which has no tokens.  The file is read on the driver and sent to the tasks.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(model_file))

    def judge(column: pa.Array) -> Iterator[pa.StructArray]:
        index: defaultdict[str, int] = defaultdict(count().__next__)
        pieces = np.zeros(0, np.int64)
        for begin in range(0, len(column), TEXTS_AT_ONCE):
            texts = [t or "" for t in column.slice(begin, TEXTS_AT_ONCE).to_pylist()]
            if len(index) > KNOWN_WORDS:
                index, pieces = defaultdict(count().__next__), np.zeros(0, np.int64)
            used = [np.fromiter(map(index.__getitem__, _words(t)), np.int64) for t in texts]
            new = [w.replace(" ", SPACE) for w in list(index)[len(pieces):]]
            if new:
                pieces = np.append(pieces, counter.value.count([SPACE + w for w in new]))
            n_tokens = np.array([pieces[u].sum() for u in used], np.int64)
            n_bytes = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
            yield pa.StructArray.from_arrays([pa.array(n_bytes, pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit)],
                                             ["n_bytes", "n_tokens", "over_limit"])

    return with_result(docs, text_col, judge, "n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document.  ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts(docs, model_file).select("row.doc_id", "result.*")

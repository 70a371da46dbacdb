"""Ranked lexical search, reversed: documents stream past an inverted index of the items' terms.

There are few items (queries) and very many documents, so the items are indexed and sent to the tasks.
One pass over the texts keeps each document's length and its counts of terms that items hold.  These
small rows give the corpus figures, and then stream through the index: each term's postings add to the
scores of the items that hold it, and a heap of bounded size keeps each item's best documents.  The
heaps of all tasks are merged by rank.

Items are taken in blocks of limited size, so that what is sent to the tasks stays bounded; each block
is matched with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.tables import corpus_table, stored
from demandcast.llm.text_arrays import text_slices, words_of

TOP_K = 20
#: Characters of items in one block (a longer item is a block of its own), and the most items.
BLOCK_CHARS = 4_000_000
BLOCK_ITEMS = 5_000
#: Scores and postings that are worked on at a time.
CHUNK_CELLS = 1 << 21


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: words in each text, and the text number and hash of each word."""
    for texts in text_slices(column):
        words = words_of(texts)
        lengths = np.diff(words.first_of_text)
        yield lengths, np.repeat(np.arange(len(texts)), lengths), words.hashes


class ItemIndex:
    """Which items hold each term, and how often; terms are known by 64-bit hashes."""

    def __init__(self, texts: list[str | None]):
        items, hashes, first = [], [], 0
        for lengths, text, terms in term_counts(pa.array(texts, pa.string())):
            items.append(text + first)
            hashes.append(terms)
            first += len(lengths)
        item, term = np.concatenate([np.zeros(0, np.int64), *items]), np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.lexsort((item, term))
        item, term = item[order], term[order]
        begins = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (term[1:] != term[:-1]))[:len(item)])
        self.n_items = len(texts)
        self.item = item[begins]
        self.repeats = np.diff(np.append(begins, len(item)))
        self.terms, self.first = np.unique(term[begins], return_index=True)
        self.n_postings = np.diff(np.append(self.first, len(begins)))

    def counts(self, docs: DataFrame) -> DataFrame:
        """(id, n, terms, counts): each document's length in words and its counts of indexed terms.

        Documents without any word are left out.
        """
        terms = self.terms

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                begin = 0
                for lengths, text, hashes in term_counts(batch.column("text")):
                    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                    known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
                    pair, count = np.unique(text[known] * max(len(terms), 1) + at[known], return_counts=True)
                    held, term = np.divmod(pair, max(len(terms), 1))
                    ends = pa.array(np.searchsorted(held, np.arange(len(lengths) + 1)).astype(np.int32))
                    rows = pa.RecordBatch.from_arrays([
                        batch.column("id").slice(begin, len(lengths)), pa.array(lengths),
                        pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(count))], ["id", "n", "terms", "counts"])
                    yield rows.filter(pa.array(lengths > 0))
                    begin += len(lengths)

        return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<long>")


class TopDocuments:
    """The ``k`` best documents of each item so far; the lesser id wins a tie."""

    def __init__(self, n_items: int, k: int):
        self.n_items, self.k = n_items, k
        self.least = np.ones(n_items, np.int64)  # a score that could still enter
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for all items (columns)."""
        if len(docs) > self.k:
            self.least = np.maximum(self.least, np.partition(scores, len(docs) - self.k, axis=0)[len(docs) - self.k])
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = (np.concatenate(x) for x in ((self.item, item), (self.doc, docs[row]), (self.score, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        self.item, self.doc, self.score = (x[rank < self.k] for x in (item, doc, score))


def _search(counts: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each item in each task."""
    total = counts.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    n_docs, n_words = total["n"], total["words"]
    held = np.zeros(len(index.terms), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TopDocuments(index.n_items, k)
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())]).astype(np.int64)
            doc = np.repeat(np.arange(len(batch)), np.diff(ends))
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 75 + (25 * batch.column("n").to_numpy() * n_docs) // n_words
            part = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * length[doc]))
            # Whole documents at a time, as many as the scores and the postings allow.
            work = np.concatenate([[0], np.cumsum(index.n_postings[term])])[ends] + np.arange(len(ends)) * index.n_items
            begin = 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(work, work[begin] + CHUNK_CELLS, "right")) - 1)
                here = slice(ends[begin], ends[end])
                n = index.n_postings[term[here]]
                posting = np.repeat(index.first[term[here]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                scores = np.zeros((end - begin) * index.n_items, np.int64)
                np.add.at(scores, np.repeat(doc[here] - begin, n) * index.n_items + index.item[posting],
                          np.repeat(part[here], n) * index.repeats[posting])
                best.add(batch.column("id").to_numpy()[begin:end], scores.reshape(end - begin, index.n_items))
                begin = end
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.item, best.doc, best.score)], ["item", "doc_id", "score"])

    return counts.where("id is not null").mapInArrow(run, "item long, doc_id long, score long")


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """The items as (id, text), in blocks of limited size; the driver holds one block at a time."""
    block, size = [], 0
    for row in items.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).toLocalIterator():
        if block and (size + len(row[1] or "") > BLOCK_CHARS or len(block) == BLOCK_ITEMS):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[1] or "")
    if block:
        yield block


def top_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K, doc_id: str = "doc_id", doc_text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, best first.

    Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased.  A document scores
    by how often it holds each of the item's terms, with less gain for each further time, more for
    rare terms and less in long documents; all arithmetic is on whole numbers, so that ties are
    exact and go to the lesser id.  Documents that share no term with an item are not returned.
    Null texts have no terms.  Rows that repeat an id are documents or items of their own; documents
    without an id count for the corpus figures only.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{doc_text}`").cast("string").alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in item_blocks(items, item_id, item_text):
        index = ItemIndex([text for _, text in block])
        best = _search(stored(index.counts(texts), "term-counts"), index, k)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"item long, item_id {kind}")
        found.append(best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")
                     .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, out of all of them."""
    return top_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))

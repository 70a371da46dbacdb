"""Document fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Every paragraph is hashed to a wide vector; a fingerprint is the sum of the vectors, lane by lane,
modulo a power of two.  Equal multisets of paragraphs thus have equal fingerprints whatever their
order, and a paragraph can be added or removed by adding or subtracting its vector.

The first lanes (64 bits each) hash the paragraph as a whole and decide equality.  The others (16
bits each) are a count sketch of its runs of words: the angle between two fingerprints there
estimates how much text the documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.tables import corpus_table
from demandcast.llm.text_arrays import Words, mix, shingles_of, text_slices, words_of

WHOLE_LANES = 8
SKETCH_LANES = 128
RUN_WORDS = 3
WIDTH = WHOLE_LANES * 8 + SKETCH_LANES * 2
RANGES_PER_PARTITION = 8

_LINES = np.arange(256).astype(np.uint8)
_LINES[0], _LINES[0x0A] = 0xFF, 0  # 0xFF never occurs in UTF-8, so it can stand for the zero byte
_LINE_VALUES = np.where(_LINES > 0, mix(_LINES.astype(np.uint64) + np.uint64(1000)), np.uint64(0))
_MORE_VALUES = np.where(_LINES > 0, mix(_LINES.astype(np.uint64) + np.uint64(2000)), np.uint64(0))


def fingerprints(column: pa.Array) -> np.ndarray:
    """Fingerprints of a column of texts, one row of WIDTH bytes each.

    Paragraphs are the lines that aren't empty.  A text without any, like null, sums to zero.
    """
    out = np.zeros((len(column), WIDTH), np.uint8)
    for texts in text_slices(column):
        lines = words_of(texts, _LINES, _LINE_VALUES)
        more = words_of(texts, _LINES, _MORE_VALUES).hashes
        full = np.flatnonzero(np.diff(lines.first_of_text) > 0)
        if not len(full):
            continue
        whole = np.zeros((len(texts), WHOLE_LANES), np.uint64)
        for lane in range(WHOLE_LANES):
            vector = mix(lines.hashes + np.uint64(lane)) ^ mix(more * np.uint64(2 * lane + 3))
            whole[full, lane] = np.add.reduceat(vector, lines.first_of_text[full])
        words = words_of(texts)
        in_line = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
        runs, first = shingles_of(Words(words.hashes, words.starts, words.ends, in_line), RUN_WORDS)
        text = np.repeat(np.arange(len(texts)), np.diff(first[lines.first_of_text]))
        lane = text * SKETCH_LANES + (runs % np.uint64(SKETCH_LANES)).astype(np.int64)
        sign = (runs >> np.uint64(62) & np.uint64(2)).astype(np.int64) - 1
        sketch = np.bincount(lane, sign, len(texts) * SKETCH_LANES).astype(np.int64).astype(np.int16)
        rows = slice(texts.first, texts.first + len(texts))
        out[rows, :WHOLE_LANES * 8] = whole.view(np.uint8)
        out[rows, WHOLE_LANES * 8:] = sketch.reshape(len(texts), SKETCH_LANES).view(np.uint8)
    return out


def combine(one: np.ndarray, other: np.ndarray, sign: int = 1) -> np.ndarray:
    """Fingerprints after adding (``sign`` 1) or removing (-1) the paragraphs of ``other``."""
    out = np.empty_like(one)
    cut = WHOLE_LANES * 8
    for lanes, kind in ((slice(0, cut), np.uint64), (slice(cut, None), np.uint16)):
        a, b = (np.ascontiguousarray(x[:, lanes]).view(kind) for x in (one, other))
        out[:, lanes] = (a + b if sign > 0 else a - b).view(np.uint8)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of common text, 0 to 1, between fingerprints row by row; 1 if equal."""
    a, b = (np.ascontiguousarray(x[:, WHOLE_LANES * 8:]).view(np.int16).astype(np.float64) for x in (one, other))
    norm = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    found = np.clip((a * b).sum(axis=1) / np.maximum(norm, 1), 0, 1)
    return np.where((one == other).all(axis=1), 1.0, found)


def _text_form(prints: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(p.tobytes()).decode() for p in prints], pa.string())


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (bucket, guest, id, text) such that each document's successor is in its bucket.

    Documents are ordered by falling id and cut into ranges of about equal size.  The topmost
    document of each range also joins the range above it, as a guest behind all others there, and
    the first document of all joins the last range.  Null ids come after all others.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("place"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(np.array(rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)).astype(np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), "right").astype(np.int32))

    tops = dict(rows.groupBy(range_of("place").alias("bucket")).agg(F.max("place")).collect())
    used = sorted(tops)
    above = {tops[b]: used[(i + 1) % len(used)] for i, b in enumerate(used)}

    @F.pandas_udf("int")
    def guest_of(place: pd.Series) -> pd.Series:
        return place.map(above).astype("Int32")

    placed = rows.select("*", range_of("place").alias("own"), guest_of("place").alias("above"))
    both = F.array(F.struct(F.col("own").alias("bucket"), F.lit(False).alias("guest")),
                   F.struct(F.col("above").alias("bucket"), F.lit(True).alias("guest")))
    return placed.select("id", "place", "text", F.inline(F.filter(both, lambda x: x["bucket"].isNotNull())))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text and its edited form, and compare them and the next text's."""
    held: pa.Table | None = None
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = pa.Table.from_batches([batch.slice(begin, 1000)])
            rows = pa.concat_tables([held, part]).combine_chunks() if held else part
            held = rows.slice(rows.num_rows - 1)
            own = np.flatnonzero(~rows.column("guest").to_numpy()[:-1])
            if not len(own):
                continue
            texts = rows.column("text").to_pylist()
            edited = []
            for i in own.tolist():
                half = len(texts[i]) // 2
                edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
            prints, new = fingerprints(rows.column("text")), fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                rows.column("id").take(pa.array(own)).combine_chunks(),
                pa.array([len(texts[i]) for i in own.tolist()], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                _text_form(prints[own]), _text_form(new),
                pa.array(likeness(prints[own], new)), pa.array(likeness(prints[own], prints[own + 1])),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and tell how alike they look.

    The edited form has the last half of a text's characters (rounded down) replaced by as many
    from the start of the next document, in order of falling id; the first one follows the last.
    Null texts count as empty.  Rows with the same id follow each other in the order of their
    texts.  A single row follows itself; an empty table gives an empty result.
    """
    rows = _with_next(docs, id_col, text_col)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartition(partitions, "bucket")
               .sortWithinPartitions("bucket", "guest", F.desc("place"), F.desc("text"))
               .select("guest", "id", "text"))
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return ordered.mapInArrow(_compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited form, with their likeness."""
    return compare_with_edits(corpus_table(spark, data_dir, "documents"))

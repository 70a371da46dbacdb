"""Near-duplicate documents: a MinHash-banded similarity join on word n-grams.

1. Each text becomes the set of hashes of its runs of ``size`` words.  Its MinHash signature is
   cut into bands; the number of bands and of rows in each follow from the wanted recall.
2. Texts with the same words in the same order are one *version*; only versions are compared.
3. Band hashes are shuffled; buckets that hold the same versions are compared once.
4. Every pair in a bucket is verified on the full n-gram sets.  A large bucket is cut into blocks
   and each pair of blocks is a group of its own, so no task holds a whole large bucket, no pair
   is dropped and the pairs themselves are never written: a group returns counts and a spanning
   forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.groups import sorted_groups
from demandcast.llm.tables import broadcast_up_to, corpus_table, stored
from demandcast.llm.text_arrays import BASE, mix, shingles_of, text_slices, words_of

NGRAM_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.9995
MAX_HASHES = 100
BLOCK_VERSIONS = 512
BLOCK_NGRAMS = 1_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that reach ``recall`` at ``similarity``.

    A pair meets in some band with probability 1 - (1 - similarity**rows)**bands.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        hit = similarity ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("the wanted recall needs more hash functions than max_hashes")
    return best


def _signer(bands: int, rows: int, size: int):
    """Partition function: (row_key, text) -> (row_key, version, n_grams, bands)."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts)
                grams, first = shingles_of(words, size)
                full = np.flatnonzero(np.diff(first) > 0)
                order = np.arange(len(words.hashes), dtype=np.uint64)
                order -= np.repeat(words.first_of_text[:-1], np.diff(words.first_of_text)).astype(np.uint64)
                keys = np.zeros((len(full), bands), np.uint64)
                version = np.zeros((len(full), 2), np.uint64)
                if len(full):
                    starts = first[full]
                    for band in range(bands):
                        for row in range(rows):
                            least = np.minimum.reduceat(grams * factors[band * rows + row], starts)
                            keys[:, band] = mix(keys[:, band] * np.uint64(BASE) + least + np.uint64(row))
                    at = words.first_of_text[full]
                    for part in range(2):
                        version[:, part] = np.add.reduceat(mix(words.hashes + mix(order * np.uint64(2) + np.uint64(part))), at)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row_key").take(pa.array(full + texts.first)),
                    pa.array([v.tobytes() for v in version], pa.binary()),
                    pa.array(np.diff(first)[full].astype(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                             pa.array(keys.reshape(-1).view(np.int64))),
                ], ["row_key", "version", "n_grams", "bands"])
    return sign


def _gram_sets(size: int):
    """Partition function: replace ``text`` by the sorted distinct hashes of its n-grams, as bytes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                grams, first = shingles_of(words_of(texts), size)
                part = batch.slice(texts.first, len(texts))
                packed = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield part.set_column(part.schema.get_field_index("text"), "grams", pa.array(packed, pa.binary()))
    return sets


def _linked(group: pa.Table, similarity: float) -> tuple[list, list, list]:
    """Links of one group: versions, how many documents each gained as partners, and its root.

    Pairs count only in the first band they share, so every pair counts once over all buckets.
    With two blocks, only pairs across them count; pairs within a block have their own group.
    """
    n = group.num_rows
    versions = group.column("version").to_pylist()
    copies = group.column("copies").to_numpy()
    side = group.column("side").to_numpy()
    band = group.column("band")[0].as_py()
    keys = np.array(group.column("bands").to_pylist(), np.int64)[:, :band]
    sets = [np.frombuffer(x, np.uint64) for x in group.column("grams").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    two_blocks = group.column("block_a")[0].as_py() != group.column("block_b")[0].as_py()
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(ids.max() + 1, np.int32)
    partners = np.zeros(n, np.int64)
    links: list[np.ndarray] = []
    for i in range(n):
        others = np.arange(i + 1, n)
        others = others[np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i])]
        if two_blocks:
            others = others[side[others] != side[i]]
        if band:
            others = others[~(keys[others] == keys[i]).any(axis=1)]
        if len(others):
            present[ids[first[i]:first[i + 1]]] = 1
            if len(others) * 2 > n - i:
                both = np.add.reduceat(present[ids[first[i + 1]:]], first[i + 1:-1] - first[i + 1])[others - i - 1]
            else:
                both = np.array([present[ids[first[j]:first[j + 1]]].sum() for j in others])
            present[ids[first[i]:first[i + 1]]] = 0
            others = others[both >= similarity * (sizes[i] + sizes[others] - both) - 1e-9]
            partners[i] += copies[others].sum()
            partners[others] += copies[i]
        links.append(others)
    root = np.arange(n)
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(links):
            if len(others):
                low = min(root[i], root[others].min())
                if root[i] != low or (root[others] != low).any():
                    root[i], root[others], changed = low, low, True
    hit = np.flatnonzero(partners)
    return [versions[i] for i in hit], partners[hit].tolist(), [versions[root[i]] for i in hit]


def _verifier(similarity: float):
    """Partition function over rows sorted by group: (version, partners, root) of its links."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "block_a", "block_b"]):
            if group.num_rows > 1:
                versions, partners, roots = _linked(group, similarity)
                if versions:
                    yield pa.RecordBatch.from_arrays([pa.array(versions, pa.binary()), pa.array(partners, pa.int64()),
                                                      pa.array(roots, pa.binary())], ["version", "partners", "root"])
    return verify


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = NGRAM_WORDS,
                    similarity: float = SIMILARITY, recall: float = TARGET_RECALL,
                    max_hashes: int = MAX_HASHES) -> DataFrame:
    """Return (row_key, class_id, n_links), one row for each distinct (id, text) of ``docs``.

    ``class_id`` is the least id of a document's class: all documents it reaches over links of
    Jaccard similarity ``similarity`` or more.  ``n_links`` counts the documents it is itself
    similar to.  Texts without words (null, empty, only signs) have no n-grams and stay alone.
    Rows repeated with the same id and text count as one document; ``row_key`` is the hash
    ``document_key`` gives them.  An empty table gives an empty result.
    """
    bands, rows = choose_bands(similarity, recall, max_hashes)
    keyed = docs.select(document_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    signed = stored(keyed.select("row_key", "text").mapInArrow(
        _signer(bands, rows, size), "row_key binary, version binary, n_grams long, bands array<long>"), "signatures")
    versions = signed.groupBy("version").agg(F.count_distinct("row_key").alias("copies"), F.min("row_key").alias("row_key"),
                                             F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands"))
    versions = stored(versions, "versions")

    # Buckets with two versions or more; of buckets with the same versions, the first band's.
    banded = versions.select("version", "n_grams", F.posexplode("bands").alias("band", "key"))
    buckets = (banded.groupBy("band", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("n_grams").alias("n_grams"),
                    F.bit_xor(F.xxhash64("version")).alias("x"), F.bit_xor(F.xxhash64("version", F.lit(1))).alias("y"))
               .where("n > 1")
               .groupBy("n", "x", "y").agg(F.min_by(F.struct("band", "key", "n_grams"), "band").alias("b"))
               .select("b.band", "b.key", F.greatest(F.ceil(F.col("n") / BLOCK_VERSIONS),
                                                     F.ceil(F.col("b.n_grams") / BLOCK_NGRAMS)).cast("int").alias("blocks")))
    members = stored(banded.join(buckets, ["band", "key"]).select("version", "band", "key", "blocks"), "members")

    # The n-gram sets of these versions only, each read from one of its documents.
    wanted = versions.join(members.select("version").distinct(), "version", "left_semi")
    wanted = stored(wanted.select("row_key", "version", "copies", "bands"), "wanted")
    sets = (keyed.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["row_key"])
            .mapInArrow(_gram_sets(size), "row_key binary, grams binary, version binary, copies long, bands array<long>"))

    # A version in block k of a bucket meets every block: it goes to the groups (j, k) and (k, j).
    block = F.pmod(F.xxhash64("version", F.lit(2)), F.col("blocks")).cast("int")
    pairs = (members.withColumn("side", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("version", "band", "side", F.xxhash64("band", "key").alias("bucket"),
                     F.least("side", "other").alias("block_a"), F.greatest("side", "other").alias("block_b")))
    group = ["bucket", "block_a", "block_b"]
    n_groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (pairs.join(sets.drop("row_key"), "version").repartition(n_groups, *group).sortWithinPartitions(*group)
             .mapInArrow(_verifier(similarity), "version binary, partners long, root binary"))
    with broadcast_up_to(docs.sparkSession):
        found = stored(found, "found")

    classes = connected_components(found.select(F.col("version").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("version").agg(F.sum("partners").alias("partners"))
    per_version = (versions.select("version", "copies").join(links, "version", "left")
                   .join(classes.withColumnRenamed("node", "version"), "version", "left")
                   .select("version", F.coalesce("root", "version").alias("class"),
                           (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    ids = keyed.select("row_key", "id").distinct()
    placed = (ids.join(signed.select("row_key", "version").distinct(), "row_key", "left").join(per_version, "version", "left")
              .select("row_key", "id", F.coalesce("class", "row_key").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    placed = stored(placed, "placed")
    first = placed.groupBy("class").agg(F.min("id").alias("class_id"), F.min_by("row_key", F.struct("id", "row_key")).alias("keeper"))
    return placed.join(first, "class").select("row_key", "id", "class_id", "n_links", (F.col("row_key") == F.col("keeper")).alias("is_first"))


def document_key(id_col: str = "doc_id", text_col: str = "text"):
    """A 128-bit key of one document: its id together with its text."""
    return F.unhex(F.substring(F.sha2(F.concat_ws("|", F.coalesce(F.col(id_col).cast("string"), F.lit("null")),
                                                  F.coalesce(F.col(text_col).cast("string"), F.lit(""))), 256), 1, 32))


def keep_one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the least id.

    Takes the settings of ``near_duplicates``.  Of rows repeated with the same id and text, one
    stays.  All columns are kept as they are.
    """
    found = near_duplicates(docs, **settings)
    dropped = stored(found.where("not is_first").select("row_key"), "dropped")
    key = document_key(settings.get("id_col", "doc_id"), settings.get("text_col", "text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("row_key"))
    return rows.join(dropped, "row_key", "left_anti").dropDuplicates(["row_key"]).select("row.*")


def ngram_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, class_id, n_links) for every document: its near-duplicate class and links."""
    docs = corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "class_id", "n_links")

"""Document quality: what a text looks like, combined with what its site is usually like.

A logistic classifier turns the surface of a text into a probability of being good.  Its mean over
a site is shrunk towards the mean of all documents, and the mean over a section of a site towards
that of the site; the fewer documents, the more.  How strongly is estimated from the spread of the
means themselves (empirical Bayes).  The section's shrunken mean then is the prior of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.regression import fit_logistic
from demandcast.llm.rows import with_result
from demandcast.llm.tables import corpus_table, stored
from demandcast.llm.text_arrays import Texts, shingles_of, text_slices, words_of

#: Labelled documents used to fit the classifier, at most; chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
KEEP_FROM = 0.5
_UPPER = np.zeros(256, np.int64)
_UPPER[0x41:0x5B] = 1
_LETTER = np.zeros(256, np.int64)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0xC0:] = 1
_SIGN = np.zeros(256, np.int64)
_SIGN[[*b"!#$%&*+/<=>@[]^_`{|}~\\"]] = 1


def surface(texts: Texts) -> np.ndarray:
    """Features of each text, all between 0 and about 1; a text without words has zeros."""
    words = words_of(texts)
    n_words = np.diff(words.first_of_text)
    runs, first = shingles_of(words, 3)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((runs, text))
    repeated = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeats = np.bincount(text[order][1:][repeated], minlength=len(texts))

    def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[texts.data])])[texts.offsets]
        return np.diff(total) / np.maximum(of, 1)

    sizes = np.diff(texts.offsets)
    letters = share(_LETTER, np.ones(len(texts), np.int64))
    features = [np.ones(len(texts)), np.minimum(share(_SIGN, n_words), 3) / 3, share(_UPPER, letters),
                repeats / np.maximum(np.diff(first), 1), letters / np.maximum(n_words, 1) / 20,
                np.log1p(sizes) / 12, np.exp(-n_words / 10)]
    return np.stack(features, axis=1) * (n_words > 0)[:, None]


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Classifier weights from at most ``limit`` documents with a ``quality`` label (1 is good)."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    chosen = docs.select("doc_id", "text").join(known, "doc_id")

    def judge(column: pa.Array) -> Iterator[pa.StructArray]:
        for texts in text_slices(column):
            yield pa.StructArray.from_arrays([pa.array(list(surface(texts)), pa.list_(pa.float64()))], ["features"])

    rows = with_result(chosen, "text", judge, "features array<double>").select("row.quality", "result.features").toPandas()
    if rows["quality"].nunique() < 2:
        return np.zeros(7)
    return fit_logistic(np.stack(rows["features"].to_numpy()), rows["quality"].to_numpy(np.float64))


def document_evidence(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """(row, result) for every row of ``docs``; ``result.evidence`` is the text's own probability.

    Null texts count as empty and have even odds.
    """
    def judge(column: pa.Array) -> Iterator[pa.StructArray]:
        for texts in text_slices(column):
            odds = np.clip(surface(texts) @ weights, -12, 12)
            yield pa.StructArray.from_arrays([pa.array(1 / (1 + np.exp(-odds)))], ["evidence"])

    return with_result(docs, text_col, judge, "evidence double")


def _strength(groups: DataFrame, mean: float, parent: str | None = None) -> float:
    """Documents' worth of prior: how many documents a group's own mean needs to outweigh it.

    By the method of moments for beta-distributed means.  Sampling noise is taken off the spread.
    """
    centre = F.col(parent) if parent else F.lit(mean)
    noise = mean * (1 - mean)
    spread = groups.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - centre, 2)), F.count(F.lit(1)), F.sum("n")).first()
    if not spread[1] or not noise:
        return 100.0
    between = max((spread[0] - spread[1] * noise) / spread[2], noise / 10_000)
    return min(max(noise / between - 1, 1.0), 10_000.0)


def site_priors(evidence: DataFrame) -> DataFrame:
    """(host, path, prior, base) from rows (host, path, evidence): shrunken mean quality of each.

    Sums are combined before the shuffle, so a site with very many documents is no burden.
    """
    paths = stored(evidence.groupBy("host", "path").agg(F.count("evidence").alias("n"), F.sum("evidence").alias("total")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.5
    strength = _strength(hosts, mean)
    hosts = hosts.select("host", ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("host_prior"))
    paths = stored(paths.join(hosts, "host"), "paths")
    strength = _strength(paths, mean, "host_prior")
    prior = (F.col("total") + strength * F.col("host_prior")) / (F.col("n") + strength)
    return stored(paths.select("host", "path", prior.alias("prior"), F.lit(mean).alias("base")), "priors")


def posterior(evidence: Column, prior: Column, base: Column) -> Column:
    """The document's probability after its section's prior replaces the overall base rate."""
    def odds(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(p / (1 - p))

    return 1 / (1 + F.exp(-(odds(evidence) + odds(prior) - odds(base))))


def _place(host: Column, path: Column) -> list[Column]:
    return [F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path")]


def keep_good_documents(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang",
                        keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without those whose quality is below ``keep_from``; all columns stay as they are.

    ``labels`` (doc_id, quality) trains the classifier.  Without usable labels, and in an empty
    table, nothing is rejected.  A null host or path is a site or section of its own.
    """
    found = stored(document_evidence(docs, fit_quality(docs, labels)), "judged")
    place = _place(F.col(f"row.`{host_col}`"), F.col(f"row.`{path_col}`"))
    priors = site_priors(found.select(*place, "result.evidence"))
    score = posterior(F.col("result.evidence"), F.col("prior"), F.col("base"))
    return found.select("row", "result", *place).join(priors, ["host", "path"]).where(score >= keep_from).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: own evidence, its section's prior, both combined, and a verdict.

    A document's source is its site, and the source's texts in one language are a section.
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    weights = fit_quality(docs, corpus_table(spark, data_dir, "labels"))
    found = document_evidence(docs, weights)
    found = stored(found.select("row.doc_id", *_place(F.col("row.source"), F.col("row.lang")), "result.evidence"), "evidence")
    score = posterior(F.col("evidence"), F.col("prior"), F.col("base"))
    return (found.join(site_priors(found), ["host", "path"])
            .select("doc_id", "host", "path", "evidence", "prior", score.alias("quality"), (score >= KEEP_FROM).alias("keep")))

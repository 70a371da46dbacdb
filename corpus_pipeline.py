"""From raw documents to token ids: the stages a corpus passes before language-model training.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the ``documents`` table,
and returns what is left of them in the same columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.byte_bpe import RANK_FILE, encode_texts
from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.line_dedup import drop_repeated_lines
from demandcast.llm.ngram_join import keep_one_of_each_class
from demandcast.llm.quality import keep_good_documents
from demandcast.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents of low quality."""
    return keep_good_documents(docs, corpus_table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat lines of other documents or of their own.

    A document that loses all it has is dropped; one that had no text to begin with stays.
    """
    found = drop_repeated_lines(docs)
    lost = F.col("result.n_repeated") + F.col("result.n_near") > 0
    text = F.col("result.text")
    kept = found.where(~(lost & (F.trim(F.regexp_replace(text, r"\s+", " ")) == "")) | text.isNull())
    changed = {"text": text, "n_chars": F.when(lost, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark's items."""
    return drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, under the vocabulary in $TOKENIZER_DIR."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded.select("row.doc_id", "row.lang", "row.source", F.size("result.ids").alias("n_tokens"), "result.ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of one data folder; each result is stored in between."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

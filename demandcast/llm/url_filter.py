"""URL filter: a short list of rules, and association rules mined from labelled pages beyond it.

A URL is the set of its tokens: words of the host name, parts of the path.  FP-growth finds token
sets that occur together with the label *bad*; those frequent and reliable enough become rules.
An inverted index from tokens to rules then finds the rules whose tokens a URL has in full.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.tables import corpus_table, stored

#: (verdict, host with its subdomains, start of the path).
LISTED = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
MIN_SUPPORT = 0.002
MIN_PAGES = 10
MIN_CONFIDENCE = 0.7
BAD = "label:bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path; empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def listed_rule(host: Column, path: Column, listed: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest listed rule that fits; null if none does."""
    rule = verdict = None
    for decision, suffix, start in sorted(listed, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(start)
        rule = F.when(fits, suffix + start) if rule is None else rule.when(fits, suffix + start)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    return (F.lit(None).cast("string"),) * 2 if rule is None else (rule, verdict)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of the host name and parts of the path; numbers all count as one token."""
    words = F.transform(F.split(host, r"[.\-]"), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(words, parts), lambda x: ~x.isin("host:", "path:")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_id, token, size): token sets that mean a bad page, from rows (tokens, bad).

    A rule needs ``min_support`` of the pages, MIN_PAGES at least, and ``min_confidence``.
    """
    n = labelled.count()
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    growth = FPGrowth(itemsCol="items", minSupport=min(max(min_support, MIN_PAGES / max(n, 1)), 1.0), minConfidence=min_confidence)
    rules = growth.fit(items).associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
    return rules.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.size("antecedent").alias("size"),
                        F.explode("antecedent").alias("token"))


def filter_urls(pages: DataFrame, labels: DataFrame, listed: list[tuple[str, str, str]] = LISTED) -> DataFrame:
    """(page_id, host, path, rule, verdict, n_mined) for every row of ``pages`` (page_id, url).

    The longest fitting rule of ``listed`` decides.  Elsewhere a page is blocked if a mined rule
    matches (``n_mined`` counts them) and allowed if none does.  ``labels`` (page_id, bad) trains
    the rules; nulls are left out.  Null URLs have neither host nor path and are allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    rules = stored(mine_rules(rows.join(known, "page_id").select("tokens", "bad")), "url-rules")

    # Urls with the same tokens share their matches; hot token sets are matched once.
    sets = rows.select(F.array_sort("tokens").alias("tokens")).distinct()
    matches = (sets.select("tokens", F.explode("tokens").alias("token")).join(rules, "token")
               .groupBy("tokens", "rule_id").agg(F.count(F.lit(1)).alias("found"), F.first("size").alias("size"))
               .where("found = size").groupBy("tokens").agg(F.count(F.lit(1)).alias("n_mined")))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), listed)
    n_mined = F.coalesce("n_mined", F.lit(0))
    return (rows.withColumn("tokens", F.array_sort("tokens")).join(matches, "tokens", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(n_mined > 0, "block").otherwise("allow")).alias("verdict"), n_mined.alias("n_mined")))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, bad) for pages whose document is labelled; its id is the last part of the URL's path."""
    doc_id = F.regexp_extract("url", r"://[^?#]*/([0-9]+)/?(?:[?#]|$)", 1).try_cast("long")
    bad = labels.select("doc_id", (F.col("quality") == 0).alias("bad"))
    return pages.select("page_id", doc_id.alias("doc_id")).join(bad, "doc_id").select("page_id", "bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages whose text is labelled low quality are the bad examples."""
    pages = corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, page_labels(pages, corpus_table(spark, data_dir, "labels")))

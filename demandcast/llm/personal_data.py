"""Personal data: exact patterns first, then further spans by weak supervision.

Addresses of mail and network, card and phone numbers that match a strict pattern are always
reported.  Numbers run into each other, or are written in other ways, and then escape it.  Looser
patterns propose spans for those.  Labelers vote on every span: form, check digits, gazetteers and
the words around it.  Expectation maximisation estimates from all votes how reliable each labeler
is, without any labelled text, and its verdicts train a small classifier that accepts or rejects
the proposed spans.  The search and the votes are DataFrame expressions; only the counts of vote
patterns, at most 64, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.regression import fit_logistic
from demandcast.llm.tables import corpus_table, stored

KINDS = ["email", "ip", "card", "phone"]
#: Possessive groups match the same as plain ones here and need no stack for long runs.  A mail
#: address begins with its run of letters, or where the match before it ended.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\s?(?:\(at\)|\[at\])\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\.|\(dot\)|\[dot\])\s?[A-Za-z0-9-]{2,63}){1,4}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\s?\[?\.\]?\s?[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])\+?[0-9]{0,3}[\x20.-]?\([0-9]{2,4}\)[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}
#: A text without this sign has no match.
NEEDS = {"email": ("@", "at"), "ip": (".", "."), "card": ("", ""), "phone": ("+", "(")}
MAIL_ENDINGS = ["com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "eu"]
COUNTRY_CODES = ["1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49",
                 "52", "55", "61", "81", "86", "91"]
CONTEXT_WORDS = r"(?i)mail|phone|tel|mobile|call|fax|contact|card|visa|account|iban|address|server|host|\bip\b|@"
CONTEXT_CHARS = 40
LABELERS = ["form", "check", "gazetteer", "context"]
SPAN = "struct<kind:int,start:int,end:int,value:string>"


def locate(text: Column, pattern: str, kind: int) -> Column:
    """Matches of ``pattern``, leftmost first, with their places in characters (end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(piece["match"].isNull(), state["out"]).otherwise(F.array_append(state["out"], span)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(pieces, start, add, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double."""
    def worth(char: Column, place: Column) -> Column:
        digit = char.cast("int")
        return F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether the digits of a strict match can be what its kind says."""
    digits = _digits(span["value"])
    parts = F.transform(F.split(span["value"], r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", ""))
    return (F.when(span["kind"] == 1, F.forall(parts, lambda x: (F.length(x) <= 3) & (F.substring(x, 1, 3).cast("int") <= 255)))
            .when(span["kind"] == 2, F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False))
            .when(span["kind"] == 3, F.length(digits).between(8, 15)).otherwise(True))


def _votes(text: Column, span: Column) -> Column:
    """One 0 or 1 of each labeler, as a string of digits."""
    value, digits, kind = span["value"], _digits(span["value"]), span["kind"]
    around = F.concat(F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS))),
                      F.lit(" "), F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))
    form = (F.when(kind == 0, value.contains("@")).when(kind == 1, ~value.rlike(r"[\s\[]"))
            .when(kind == 2, value.rlike(r"^[0-9]{16}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$")).otherwise(value.startswith("+")))
    check = (F.when(kind == 1, F.forall(F.split(value, "[^0-9]+"), lambda x: (F.length(x) <= 3) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255)))
             .when(kind == 2, passes_luhn(digits)).when(kind == 3, F.length(digits).between(10, 13)).otherwise(F.length(value) <= 254))
    gazetteer = (F.when(kind == 0, F.lower(F.regexp_extract(value, "([A-Za-z0-9-]+)$", 1)).isin(MAIL_ENDINGS))
                 .when(kind == 1, ~F.regexp_extract(value, "^[0-9]+", 0).isin("0", "00", "000"))
                 .when(kind == 2, F.substring(digits, 1, 1).isin("2", "3", "4", "5", "6"))
                 .otherwise(F.regexp_extract(value, r"^\+?([0-9]{0,3})", 1).isin(COUNTRY_CODES)))
    return F.concat(*[F.coalesce(v, F.lit(False)).cast("int").cast("string") for v in (form, check, gazetteer, around.rlike(CONTEXT_WORDS))])


def _patterns(text: Column, patterns: dict[str, str], needs: int) -> Column:
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(*[F.when(text.contains(NEEDS[k][needs]), locate(text, patterns[k], i)).otherwise(none) for i, k in enumerate(KINDS)])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, kinds: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation maximisation.

    ``votes`` has a row of 0 and 1 for each pattern and kind, seen ``counts`` times.  Labelers are
    taken as independent given the truth; each kind has its own share of true spans.  The start
    is the mean vote, so that agreement of most labelers means yes.
    """
    truth = 0.1 + 0.8 * votes.mean(axis=1)
    for _ in range(rounds):
        yes, no = truth * counts, (1 - truth) * counts
        hit = (yes @ votes + 1) / (yes.sum() + 2)
        false = np.minimum((no @ votes + 1) / (no.sum() + 2), hit)  # a labeler is never worse than chance
        odds = votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        for kind in np.unique(kinds):
            own = kinds == kind
            share = (yes[own].sum() + 1) / (counts[own].sum() + 2)
            odds[own] += np.log(share / (1 - share))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) for every row of ``docs``: sorted arrays of (kind, start, end).

    ``kind`` is a place in KINDS.  ``base`` has the valid strict matches, ``spans`` those and the
    accepted proposals that overlap no base span of their kind.  Null and empty texts have none.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("base", F.filter(_patterns(text, STRICT, 0), is_valid)).withColumn("loose", _patterns(text, LOOSE, 1))
    new = F.filter("loose", lambda x: ~F.exists("base", lambda b: (b["kind"] == x["kind"]) & (b["start"] < x["end"]) & (x["start"] < b["end"])))

    def voted(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                     _votes(text, s).alias("votes")))

    found = stored(rows.select("id", voted(F.col("base")).alias("base"), voted(new).alias("new")), "personal-data")

    seen = (found.select(F.explode(F.concat("base", "new")).alias("s")).groupBy("s.kind", "s.votes")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "votes").collect())
    accepted = accepted_patterns([(r["kind"], r["votes"], r["n"]) for r in seen])

    def plain(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    extra = F.filter("new", lambda s: F.concat(s["kind"].cast("string"), F.lit(":"), s["votes"]).isin(accepted))
    return found.select("id", plain(F.col("base")).alias("base"), plain(F.concat(F.col("base"), extra)).alias("spans"))


def accepted_patterns(seen: list[tuple[int, str, int]]) -> list[str]:
    """Vote patterns ``kind:votes`` that the final classifier takes for personal data.

    ``seen`` has each kind and pattern with its count.  The classifier is a logistic regression on
    the votes and the kind; every pattern trains it as positive and as negative, weighted by the
    probabilities that expectation maximisation gives it.
    """
    if not seen:
        return []
    votes = np.array([[int(v) for v in pattern] for _, pattern, _ in seen], np.float64)
    kinds, counts = np.array([k for k, _, _ in seen]), np.array([n for _, _, n in seen], np.float64)
    truth = estimate_reliability(votes, counts, kinds)
    features = np.concatenate([votes, np.eye(len(KINDS))[kinds]], axis=1)
    weights = fit_logistic(features, truth, counts=np.log1p(counts))
    return [f"{k}:{pattern}" for (k, pattern, _), row in zip(seen, features) if row @ weights > 0]


def _is_kind(kind: int):
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of each document's strict matches, and all its spans as text."""
    found = find_personal_data(corpus_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", _is_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

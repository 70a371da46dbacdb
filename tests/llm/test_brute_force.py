"""Inner parts of the corpus operators against plain Python versions, and tables of odd shape.

All texts, URLs and labels are made up for the tests.
"""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import (decontamination, fingerprints, line_dedup, ngram_join, personal_data, quality, toxicity,
                            url_filter)


def test_word_scores_sum_over_gapped_triples():
    rng = random.Random(1)
    words = ["ab", "abc", "aaaaaa", *("".join(rng.choice("abcd") for _ in range(rng.randint(1, 9))) for _ in range(40))]
    weights = np.random.default_rng(1).normal(size=toxicity.SYMBOLS ** 3)
    for word, score in zip(words, toxicity._letters_of(words).scores(weights)):
        letters = [toxicity.WORD_START, *(ord(c) - 96 for c in word)]
        total = square = 0.0
        for i, j, k in itertools.combinations(range(len(letters)), 3):
            if k - i < toxicity.SPAN:
                decay = toxicity.DECAY ** (k - i + 1)
                total += decay * weights[(letters[i] * toxicity.SYMBOLS + letters[j]) * toxicity.SYMBOLS + letters[k]]
                square += decay ** 2
        assert score == pytest.approx(total / (square or 1) ** 0.5)


def test_fingerprints_are_equal_only_for_equal_paragraphs():
    rng = random.Random(2)
    texts = ["\n".join(rng.choice(["a b", "b a", "a", "", "c d e"]) for _ in range(rng.randint(0, 4))) for _ in range(150)]
    prints = fingerprints.fingerprints(pa.array(texts))
    paragraphs = [sorted(filter(None, t.split("\n"))) for t in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert (prints[i] == prints[j]).all() == (paragraphs[i] == paragraphs[j])


def test_likeness_is_the_angle_between_word_runs():
    rng = random.Random(3)
    said = [str(rng.random()) for _ in range(400)]
    texts = [" ".join(said[i:i + 200]) for i in range(0, 201, 20)]

    def runs(text):
        words = text.split()
        return Counter(zip(words, words[1:], words[2:]))

    prints, first = fingerprints.fingerprints(pa.array(texts)), runs(texts[0])
    for text, found in zip(texts, fingerprints.likeness(np.repeat(prints[:1], len(texts), axis=0), prints)):
        other = runs(text)
        dot = sum(n * other[r] for r, n in first.items())
        angle = dot / (sum(n * n for n in first.values()) * sum(n * n for n in other.values())) ** 0.5
        assert found == pytest.approx(angle, abs=0.3)


def test_mined_rules_match_all_token_sets(spark):
    rng = random.Random(4)
    tokens = ["pills", "news", "shop", "blog", "win"]
    urls = [("-".join(rng.sample(tokens, rng.randint(1, 4)))) for _ in range(400)]
    bad = [("pills" in u and "win" in u) or ("blog" in u and rng.random() < 0.5) for u in urls]
    pages = spark.createDataFrame([(i, f"http://{u}/") for i, u in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame(list(enumerate(bad)), "page_id long, bad boolean")
    sets = [set(u.split("-")) for u in urls]
    rules = []
    for size in range(1, len(tokens) + 1):
        for rule in map(set, itertools.combinations(tokens, size)):
            matched = [b for s, b in zip(sets, bad) if rule <= s]
            if sum(matched) >= url_filter.MIN_PAGES and sum(matched) / len(matched) >= url_filter.MIN_CONFIDENCE:
                rules.append(rule)
    found = {r.page_id: (r.n_mined, r.verdict) for r in url_filter.filter_urls(pages, labels, []).collect()}
    for i, s in enumerate(sets):
        n = sum(rule <= s for rule in rules)
        assert found[i] == (n, "block" if n else "allow")
    assert len(rules) > 1


def test_sparse_sites_shrink_towards_the_mean(spark):
    rng = random.Random(5)
    rows = [(f"h{h}", f"p{p}", min(max(rng.gauss(0.2 + 0.06 * h, 0.2), 0.0), 1.0))
            for h in range(10) for p in range(3) for _ in range(1 if p == 2 else 40)]
    found = {(r.host, r.path): r for r in quality.site_priors(spark.createDataFrame(rows, "host string, path string, evidence double")).collect()}
    mean = sum(e for *_, e in rows) / len(rows)

    def shrunken(key, centre):
        """Means of groups drawn to ``centre``, the more the smaller the spread between groups."""
        groups = defaultdict(list)
        for row in rows:
            groups[key(row)].append(row[2])
        seen = {g: v for g, v in groups.items() if len(v) > 1}
        noise, n = mean * (1 - mean), sum(map(len, seen.values()))
        spread = sum(len(v) * (sum(v) / len(v) - centre(g)) ** 2 for g, v in seen.items())
        worth = min(max(noise / max((spread - len(seen) * noise) / n, noise / 10_000) - 1, 1.0), 10_000.0)
        return {g: (sum(v) + worth * centre(g)) / (len(v) + worth) for g, v in groups.items()}

    hosts = shrunken(lambda r: r[0], lambda g: mean)
    paths = shrunken(lambda r: r[:2], lambda g: hosts[g[0]])
    assert found.keys() == paths.keys()
    for place, prior in paths.items():
        assert found[place].prior == pytest.approx(prior) and found[place].base == pytest.approx(mean)


def test_one_of_each_class_keeps_every_column(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(2, text, "b", 1), (1, text, "a", 2), (3, "other", "c", 3), (3, "other", "c", 3), (4, None, None, None)],
                                 "doc_id long, text string, _row_key string, row_key int")
    kept = ngram_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, "a", 2), (3, "other", "c", 3), (4, None, None, None)]


def _operators(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    return {
        "quality": lambda docs: quality.document_evidence(docs, np.zeros(7)),
        "lines": line_dedup.drop_repeated_lines,
        "fingerprints": fingerprints.compare_with_edits,
        "urls": lambda docs: url_filter.filter_urls(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")),
                                                    spark.createDataFrame([], "page_id long, bad boolean")),
        "personal data": personal_data.find_personal_data,
        "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity([], np.zeros(0, np.int64))),
        "contamination": lambda docs: decontamination.find_contamination(docs, items),
    }


@pytest.mark.parametrize("name", ["quality", "lines", "fingerprints", "urls", "personal data", "toxicity", "contamination"])
def test_empty_tables_and_repeated_ids(spark, name):
    """Every row gives one row, also if its id or the whole row occurs again."""
    operator, schema = _operators(spark)[name], "doc_id long, text string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "some text"), (1, "some text"), (1, "another"), (None, "x"), (None, None), (2, "")]
    assert operator(spark.createDataFrame(rows, schema)).count() == len(rows)

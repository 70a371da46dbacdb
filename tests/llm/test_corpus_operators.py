"""Corpus operators against brute-force versions and the tokenizers' own libraries.

All texts here, personal data and insults included, are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import (byte_bpe, decontamination, fingerprints, line_dedup, ngram_join, personal_data,
                            quality, tables, token_counts, toxicity, url_filter)
from demandcast.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
ODD = [None, "", " ", "\n\n", "a", "é", "%%% ###", "Ab-cD", "x" * 5000, "  two  spaces ", "🎉 中文 <s>"]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def table(spark, texts):
    """Documents with an additional column whose name the operators use themselves."""
    rows = [(i, t, "result") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, result string")


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(3, 120))) for _ in range(60)]
    near = [t.replace(t.split()[len(t.split()) // 2], "changed", 1) for t in texts[:25]]
    return texts + near + texts[:5] + ODD


def test_near_duplicates_match_all_pairs(spark, prose):
    grams = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in map(words, prose)]
    links = {i: {j for j, b in enumerate(grams) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(grams)}
    found = {r.id: r for r in ngram_join.near_duplicates(table(spark, prose)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    for i, r in found.items():
        reached, open_ = {i}, [i]
        while open_:
            new = links[open_.pop()] - reached
            reached |= new
            open_ += new
        assert r.class_id == min(reached)
    kept = ngram_join.keep_one_of_each_class(table(spark, prose))
    assert kept.columns == ["doc_id", "text", "result"]
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}
    assert ngram_join.near_duplicates(table(spark, [])).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, prose, monkeypatch):
    whole = {r.id: r.n_links for r in ngram_join.near_duplicates(table(spark, prose)).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK_VERSIONS", 1)
    assert {r.id: r.n_links for r in ngram_join.near_duplicates(table(spark, prose)).collect()} == whole


def test_contamination_matches_every_window(spark, prose):
    items = [(1, prose[0]), (2, " ".join(prose[1].split()[:4])), (2, prose[3]), (3, None), (None, prose[4])]
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[k:k + 13]), set()).add("" if item is None else str(item))
    found = decontamination.find_contamination(table(spark, prose), spark.createDataFrame(items, "item_id long, text string"))
    for r in found.select("row.doc_id", "result.*").collect():
        w, hit, ids = words(prose[r.doc_id]), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= owners
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
        if r.contaminated:
            assert words(r.clean_text) == [x for k, x in enumerate(w) if k not in hit]


def test_tokens_match_the_libraries(spark, prose):
    import sentencepiece
    import tiktoken

    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    counted = token_counts.token_counts(table(spark, prose), model).select("row.doc_id", "result.n_tokens").collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(library.encode(t or "")) for i, t in enumerate(prose)}

    ranks = os.path.join(folder, byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, prose), ranks), ranks)
    for r in encoded.select("row.doc_id", "result.ids", "decoded").collect():
        assert r.ids == library.encode_ordinary(prose[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (prose[r.doc_id] or "")


def test_items_are_cut_from_long_texts(spark):
    item = " ".join(f"item{chr(97 + i)}" for i in range(13))
    text = f"{'before ' * 300}{item}{' after' * 300}"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_contamination(table(spark, [text, "before after"]), items).select("row.doc_id", "result.*").collect()
    found = {r.doc_id: (r.n_hit, r.contaminated, r.clean_text) for r in found}
    assert found == {0: (13, False, text.replace(item, "")), 1: (0, False, None)}


def test_fingerprints_add_up_and_edits_follow_the_next_document(spark, prose):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(table(spark, prose)).collect()}
    for i, text in enumerate(prose):
        text, following = text or "", prose[(i - 1) % len(prose)] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    one, two, both, turned = fingerprints.fingerprints(pa.array(["a b\nc", "d e f", "a b\nc\nd e f", "d e f\nc\na b"]))
    assert (fingerprints.combine(one[None], two[None])[0] == both).all() and (both == turned).all()
    assert (fingerprints.combine(both[None], two[None], -1)[0] == one).all()


def test_edit_distance(spark):
    rng = random.Random(1)
    pairs = [("".join(rng.choice("ab") for _ in range(rng.randint(0, 12))), "".join(rng.choice("ab") for _ in range(rng.randint(0, 12)))) for _ in range(600)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 4):
        wrong = rows.where(line_dedup.edit_distance_within(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits))
        assert wrong.count() == 0


@pytest.mark.parametrize("paired", [32, 1])
def test_repeated_lines_go(spark, monkeypatch, paired):
    monkeypatch.setattr(line_dedup, "PAIRED_LINES", paired)
    line = "the quick brown fox jumps"
    texts = [f"{line}\nshort\nshort", f" {line}\nanother line altogether", "the quick brown fox jump", "the quikc brown fox jumps",
             "another line altogether\n\nanother line altogether", "the quick brown fox jumpss", None, ""]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).select("row.doc_id", "result.*").collect()}
    assert [found[i].text for i in range(8)] == [f"{line}\nshort", "another line altogether", "", texts[3], "", "", None, ""]
    assert [(found[i].n_repeated, found[i].n_near) for i in range(6)] == [(1, 0), (1, 0), (0, 1), (0, 0), (2, 0), (0, 1)]


@pytest.mark.parametrize("paired", [32, 1])
def test_longer_lines_may_differ_by_more_edits(spark, monkeypatch, paired):
    """Random lines and edited copies, against the distances of all pairs."""
    monkeypatch.setattr(line_dedup, "PAIRED_LINES", paired)
    rng, lines = random.Random(2), []
    for n in (39, 40, 41, 60, 79, 80, 81, 120, 160, 161, 163, 320, 322, 700):
        line = "".join(rng.choice("abcdefgh é") for _ in range(n - 2))
        for edits in [0, *range(1, 8), *range(1, 8)]:
            copy = list(f"<{line}>")
            for _ in range(edits):
                at = rng.randrange(1, len(copy) - 1)
                copy[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            lines.append("".join(copy))
    docs = table(spark, list(dict.fromkeys(lines)))
    found = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("result.n_near > 0").select("row.doc_id").collect()}
    a, b = docs.select(F.col("doc_id").alias("i"), F.col("text").alias("a")), docs.select(F.col("doc_id").alias("j"), F.col("text").alias("b"))
    n = F.least(F.length("a"), F.length("b"))
    allowed = F.when(n < 40, 1).when(n < 80, 2).when(n < 160, 3).when(n < 320, 4).when(n < 640, 5).otherwise(6)
    near = a.join(b, F.col("i") < F.col("j")).where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b") <= allowed))
    assert found == {r.j for r in near.select("j").distinct().collect()} and len(found) > 50


def test_personal_data(spark):
    texts = ["mail a.b@c.org, x@y", "+1 (826) 555-4081 190.137.223.204", "card 4111 1111 1111 1111.", "1.2.3.999", None, "9" * 4000]
    found = {r.id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [[tuple(s) for s in found[i].base] for i in range(6)] == [[(0, 5, 14)], [(1, 18, 33)], [(2, 5, 24)], [], [], []]
    assert all(set(map(tuple, r.base)) <= set(map(tuple, r.spans)) for r in found.values())


def test_listed_url_rules(spark):
    urls = ["HTTP://A.Net/EN", "http://example.net/en/1", "s://www.example.com/de/x?y", "http://fakenet/", "http://b.org/fr/", None, "x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, spark.createDataFrame([], "page_id long, bad boolean")).collect()}
    assert [found[i].rule for i in range(7)] == ["net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, None]
    assert [found[i].verdict for i in range(7)] == ["block", "allow", "block", "allow", "allow", "allow", "allow"]


def test_mined_url_rules(spark):
    pages = spark.createDataFrame([(i, f"http://{'pills' if i % 4 == 0 else 'news'}.shop/{i}") for i in range(200)], "page_id long, url string")
    labels = spark.range(100).select(F.col("id").alias("page_id"), (F.col("id") % 4 == 0).alias("bad"))
    found = url_filter.filter_urls(pages, labels).collect()
    assert len(found) == 200 and all((r.verdict == "block") == (r.page_id % 4 == 0) for r in found)


def test_labels_reach_the_pages_of_their_documents(spark):
    urls = ["http://a.org/en/7", "http://a.org/en/8?x=1", "http://a.org/9/x", "http://a.org/en/7", None, "http://a.org/" + "9" * 30]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(7, 0), (8, 1), (0, 1), (9, 0), (10, None)], "doc_id long, quality int")
    assert sorted(map(tuple, url_filter.page_labels(pages, labels).collect())) == [(0, True), (1, False), (3, True)]


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "toxic").toPandas()
    ranks, bad = rows["score"].rank(), rows["toxic"] == 1
    area = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert area > 0.93 and (rows["score"][bad] >= 0.5).mean() > 0.75
    model = toxicity.fit_toxicity([], np.zeros(0, np.int64))
    odd = toxicity.score_toxicity(table(spark, ODD), model).select("result.score").collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_insults_of_a_rare_language_are_found():
    """Made-up sentences: one toxic text in a hundred uses another insult than the rest."""
    rng = random.Random(5)

    def sentence(*extra):
        said = ["".join(rng.choice(["ta", "re", "lin", "so", "ver", "mu"]) for _ in range(rng.randint(1, 4))) for _ in range(20)]
        return " ".join(said[:10] + list(extra) + said[10:])

    toxic = [sentence("idiot") for _ in range(396)] + [sentence("talerin") for _ in range(4)]
    texts = toxic + [sentence() for _ in range(800)]
    model = toxicity.fit_toxicity(texts, np.array([1] * 400 + [0] * 800))
    scores = np.concatenate(list(model.judge(pa.array([sentence("idiot"), sentence("talerin"), sentence()], pa.large_string()))))
    assert (scores >= 0.5).tolist() == [True, True, False]


def test_disguised_insults_are_found():
    """Made-up sentences: every insult of the training texts is found in other spellings, too."""
    rng = random.Random(3)
    insults = ["idiot", "moron", "scum", "clown"]

    def sentence(*extra):
        said = ["".join(rng.choice(["ta", "re", "lin", "so", "ver", "mu"]) for _ in range(rng.randint(1, 4))) for _ in range(30)]
        return " ".join(said[:15] + list(extra) + said[15:])

    texts = [sentence(*([rng.choice(insults)] if i % 4 == 0 else [])) for i in range(800)]
    model = toxicity.fit_toxicity(texts, np.array([int(i % 4 == 0) for i in range(800)]))
    told = [sentence(w) for w in [*insults, "idxiot", "i-d-i-o-t", "i d i o t", "MORON!", "morron", "sc.um", "cl0wn"]]
    harmless = [sentence() for _ in range(20)]
    scores = np.concatenate(list(model.judge(pa.array(told + harmless, pa.large_string()))))
    assert (scores[:len(told)] >= 0.5).all() and (scores[len(told):] < 0.5).all()


def test_quality_against_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality.document_quality(spark, folder).join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id").select("keep", "label").toPandas()
    assert (rows["keep"] == (rows["label"] == 1)).mean() > 0.95
    docs = table(spark, ODD).withColumns({"source": F.lit(None).cast("string"), "lang": F.lit("en")})
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == len(ODD)


def test_join_with_a_large_key_table_drops_strangers_first(spark, monkeypatch):
    rows = spark.range(40_000).select(F.md5(F.col("id").cast("string")).alias("key"), "id")
    few = stored(rows.where("id % 20 = 0").select("key"), "few")
    passed = rows.where(tables._may_hold(few, "key", 2000)(F.xxhash64("key")))
    assert 2000 <= passed.count() < 2400 and passed.where("id % 20 = 0").count() == 2000
    monkeypatch.setattr(tables, "FEW_ROWS", 0)
    assert sorted(r.id for r in tables.join_few(rows, few, "key").collect()) == list(range(0, 40_000, 20))


def test_variants_of_a_long_line_are_told_apart_before_they_are_compared(spark):
    """Lines that differ by two words of the same letters are no candidates; edited copies are."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(8)) for _ in range(20)]
    swapped = [words[1][::-1], words[0][::-1], words[3][::-1], words[2][::-1], *words[4:]]
    lines = [" ".join(words), " ".join(swapped), " ".join(words)[:-3] + "xy"]
    n = F.length("line")
    marked = line_dedup._pair_marks(spark.createDataFrame([(x,) for x in lines], "line string")).select(
        "line", F.struct(n.alias("n"), line_dedup.allowed_edits(n).alias("edits"), *line_dedup.MARKS).alias("x"))
    one = marked.where(F.col("line") == lines[0]).select(F.col("x").alias("one"))
    near = marked.join(one).where(line_dedup._may_be_near(F.col("one"), F.col("x")))
    assert {r.line for r in near.collect()} == {lines[0], lines[2]}

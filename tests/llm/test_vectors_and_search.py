"""Links, whitening and search against brute-force versions on rows made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from demandcast.llm import lexical_search, vector_links, whitening

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.fixture(scope="module")
def embeddings():
    """Random vectors, groups of near copies, exact copies and rows that no comparison can use."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 12))
    near = [c + rng.normal(size=12) * s for c in centres[:10] for s in np.linspace(0.0, 0.2, 25)]
    vectors = [*centres, *near, *rng.normal(size=(150, 12)), *near[:30]]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2, "other") for i, v in enumerate(vectors)]
    rng.shuffle(rows)
    rows = [(int(i), v, int(label), c) for i, v, label, c in rows]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11]
    rows += [(5000 + i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(6000, rows[0][1], None, "no label"), (6001, [1.0, 2.0], 1, "short")]


def brute_links(rows, min_cosine=0.98):
    usable = [(i, v, label) for i, v, label, _ in rows
              if label is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, label in usable:
        for j, w, other in usable:
            if i != j and label == other and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= min_cosine:
                    links[i].add(j)
    return links


@pytest.mark.parametrize("cell, block", [(2048, 16_384), (20, 15)])
def test_links_match_all_pairs(spark, embeddings, monkeypatch, cell, block):
    """Whatever the size of cells and blocks, the result is that of comparing all pairs."""
    monkeypatch.setattr(vector_links, "CELL_VECTORS", cell)
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    links = brute_links(embeddings)
    found = {r.id: r for r in vector_links.linked_vectors(spark.createDataFrame(embeddings, VECTORS)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    for i, r in found.items():
        reached, open_ = {i}, [i]
        while open_:
            new = links[open_.pop()] - reached
            reached |= new
            open_ += new
        assert r.component_id == min(reached)


def test_no_linked_vector_is_out_of_reach():
    """A vector visits every cell that holds a vector within reach of it."""
    rng = np.random.default_rng(1)
    units = rng.normal(size=(400, 5))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    own, reached = vector_links.cells_within_reach(units, units[:12], 0.5)
    near = np.linalg.norm(units[:, None] - units[None], axis=2) <= 0.5
    one, other = np.nonzero(near)
    assert reached[one, own[other]].all()
    assert not reached.all()


def test_links_of_repeated_ids_and_of_nothing(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [0.0, 1.0], 0, ""), (2, [0.0, 2.0], 0, ""), (None, [0.0, 1.0], 0, "")]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.id or 0, r.n_links, r.component_id or 0) for r in found) == [(0, 0, 0), (1, 0, 1), (1, 1, 1), (2, 1, 1)]
    assert vector_links.linked_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_whitening_matches_the_covariance(spark, embeddings):
    found = whitening.whitened_components(spark.createDataFrame(embeddings, VECTORS), k=5).toPandas()
    usable = {i: v for i, v, _, _ in embeddings if v and len(v) == 12 and None not in v and all(map(math.isfinite, v))}
    x = np.floor(1024 * np.array(list(usable.values()))).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(found) == 5 * n and set(found.n) == {n}
    exact = dict(zip(usable, ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert all(exact[r.vec_id] == r.deviation for r in found.itertuples())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10
    for c in range(1, 6):
        rows = found[found.component == c].set_index("vec_id").loc[list(usable)]
        expected = (x - sums / n) @ components[:, -c] / math.sqrt(values[-c])
        sign = np.sign(expected @ rows.whitened)
        np.testing.assert_allclose(rows.whitened, sign * expected, atol=1e-8)
        np.testing.assert_allclose(rows.explained, values[-c] / values.sum(), rtol=1e-9)


def test_whitening_leaves_out_directions_without_variance(spark):
    """Entries that never change or repeat another one give no component; extreme scales still work."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(a), float(a), 7.0, float(b) * 1e-3], 0, "") for i, (a, b) in enumerate(rng.normal(size=(300, 2)) * 1e5)]
    found = whitening.whitened_components(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert sorted(set(found.component)) == [1, 2]
    assert found.identity_error.max() < 1e-9
    same = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, "")], VECTORS)
    assert whitening.whitened_components(same).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([], VECTORS)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_search(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n_docs, n_words = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, count in counts.items():
            m = 75 + (25 * lengths[doc] * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((1_000_000_000 * count[t]) // (1000 * count[t] + 12 * m)) for t in terms(text) if t in count)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("cells, block", [(1 << 21, 5_000), (50, 3)])
def test_search_matches_scoring_every_document(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "CHUNK_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = np.random.default_rng(4)
    words = ["Apple", "pear", "été", "42", "x_y", "中文", "plum", "the", "THE"] + [f"w{i}" for i in range(60)]
    weights = 1 / np.arange(1, len(words) + 1)
    draw = lambda n: " ".join(rng.choice(words, n, p=weights / weights.sum()))
    docs = [(i, draw(rng.integers(1, 60))) for i in range(200)]
    docs += [(i + 200, t) for i, t in docs[:40]] + [(900, None), (901, ""), (902, "... --"), (903, "pear " * 50_000)]
    items = [(i, draw(rng.integers(1, 12))) for i in range(8)] + [(20, None), (21, "unheard-of"), (22, "pear pear Pear")]
    found = lexical_search.top_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == brute_search(docs, items, 7)


def test_search_in_and_for_nothing(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.top_documents(docs.limit(0), items).count() == 0
    assert lexical_search.top_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.top_documents(docs.unionByName(docs), items).count() == 2

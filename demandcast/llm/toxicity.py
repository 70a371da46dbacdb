"""Toxicity scores: a support vector machine on a gapped-subsequence string kernel.

Two words are alike if they share runs of three letters that may have other letters between them,
weighted down by the gaps.  Inserted letters, signs or spaces so change little: "id-i0t" and
"i d i o t" stay close to "idiot".  The kernel is approximated with Nyström landmarks, words that
tell toxic from harmless documents or are common.  A text is as toxic as its worst word.

The decision function over landmarks is a sum over letter triples, so after training it is folded
into one table of triple weights, and scoring a corpus takes a few array passes over its letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.regression import fit_logistic
from demandcast.llm.rows import with_result
from demandcast.llm.tables import corpus_table
from demandcast.llm.text_arrays import Texts, text_slices

#: Labelled documents used for training, at most; chosen by a hash of their ids.
TRAINING_DOCUMENTS = 8000
LANDMARKS = 128
TRAINING_WORDS = 40_000
#: Score, without the bias, from which a word adds to its text's load.
SUSPICIOUS = 1.0
#: Toxic texts that a word must be in, and how many times more often than in harmless texts, to
#: count as toxic itself.  Neither grows with the data, so insults of rare languages count as well.
WITNESS_TEXTS = 3
WITNESS_RATIO = 4.0
SPAN = 5
DECAY = 0.7
SYMBOLS = 64
WORD_START = 63
FOLDS = 5

_GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(1, 27)
_LETTERS[0x80:0xC0] = 27 + np.arange(64) % 32  # second bytes of accented letters, either case
for _sign, _letter in zip(b"013457@$", b"oieastas"):
    _LETTERS[_sign] = _letter - 0x60
_BREAKS = np.zeros(256, bool)
_BREAKS[[0x20, 0x09, 0x0A, 0x0D]] = True


def _norms(longest: int) -> np.ndarray:
    """Length of the feature vector of a word by its number of letters; 1 if it has no triples."""
    sizes = np.arange(longest + 1)
    total = sum(np.maximum(sizes - b, 0) * DECAY ** (2 * (b + 1)) for _, b in _GAPS)
    return np.sqrt(np.where(total > 0, total, 1))


@dataclass
class Letters:
    """The letters of consecutive texts, the word each belongs to, and each text's first word.

    Each word begins with the letter WORD_START, which sets its stem apart from like endings.
    """
    symbols: np.ndarray
    word: np.ndarray
    first_of_text: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Letters:
        """Words end at white space; letters that stand alone, one after another, form one word."""
        data = texts.data
        symbols = _LETTERS[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:] = _BREAKS[data]
        begins[texts.offsets[:-1]] = True
        kept = np.flatnonzero(symbols)
        chunk = np.cumsum(begins[:-1])[kept]
        new = np.ones(len(kept), bool)
        new[1:] = chunk[1:] != chunk[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(kept)))
        text = np.searchsorted(texts.offsets, kept[starts], "right") - 1
        joined = np.zeros(len(starts), bool)
        joined[1:] = (sizes[1:] == 1) & (sizes[:-1] == 1) & (text[1:] == text[:-1])
        word = np.cumsum(~joined) - 1
        first = np.searchsorted(text[~joined], np.arange(len(texts) + 1))
        marked = np.insert(symbols[kept].astype(np.int32), starts[~joined], WORD_START)
        sizes = sizes + ~joined
        return cls(marked, np.repeat(word, sizes).astype(np.int32), first,
                   np.bincount(word, sizes, int(word[-1]) + 1 if len(word) else 0).astype(np.int64))

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(letter triples, the words they are in, their weight) for each pattern of gaps."""
        n = len(self.symbols)
        for a, b in _GAPS:
            if n > b:
                same = np.flatnonzero(self.word[b:] == self.word[:n - b])
                triple = (self.symbols[same] * SYMBOLS + self.symbols[same + a]) * SYMBOLS + self.symbols[same + b]
                yield triple, self.word[same], DECAY ** (b + 1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Product of each word's normed feature vector with ``weights``, a value per triple."""
        total = np.zeros(len(self.sizes))
        for triple, word, factor in self.triples():
            total += np.bincount(word, weights[triple], len(total)) * factor
        return total / _norms(int(self.sizes.max(initial=0)))[self.sizes]


def _letters_of(words: list[str]) -> Letters:
    """Each string as one word."""
    coded = [w.encode() for w in words]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in coded])])
    letters = Letters.of(Texts(np.frombuffer(b"".join(coded), np.uint8), offsets, 0))
    if len(letters.sizes) != len(words):
        raise ValueError("every string must hold letters and no white space")
    return letters


@dataclass
class ToxicityModel:
    """Weights of letter triples, and the curve from a text's worst word to its score."""
    weights: np.ndarray
    curve: np.ndarray

    def judge(self, column: pa.Array) -> Iterator[np.ndarray]:
        for texts in text_slices(column):
            yield 1 / (1 + np.exp(-np.clip(_text_features(Letters.of(texts), self.weights) @ self.curve, -30, 30)))


def _text_features(letters: Letters, weights: np.ndarray) -> np.ndarray:
    """For each text: 1, the score of its worst word, that of all suspicious words, and its size."""
    n_words = np.diff(letters.first_of_text)
    worst, load = np.full(len(n_words), -1.0), np.zeros(len(n_words))
    full = np.flatnonzero(n_words)
    if len(full):
        scores, first = letters.scores(weights), letters.first_of_text[full]
        worst[full] = np.maximum.reduceat(scores, first)
        load[full] = np.add.reduceat(np.maximum(scores - SUSPICIOUS, 0), first)
    size = np.log1p(n_words) / 5
    return np.stack([np.ones(len(worst)), worst, np.log1p(load), size, worst * size], axis=1)


def _support_vectors(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear SVM with squared hinge loss, by Newton steps on the rows inside the margin."""
    weights = np.zeros(features.shape[1])
    ridge = np.eye(len(weights)) * penalty * counts.sum()
    for _ in range(25):
        inside = labels * (features @ weights) < 1
        rows = features[inside] * counts[inside, None]
        new = np.linalg.solve(ridge + rows.T @ features[inside], rows.T @ labels[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def fit_toxicity(texts: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on labelled texts; with no texts, or of one kind only, scores are the base rate.

    A toxic text need have one toxic word only.  So its *witnesses*, the words most typical of toxic
    texts, stand for it, also with a letter inserted, against all words of the harmless texts.
    Every toxic text that has a typical word keeps a witness, and every witness is a landmark;
    common words fill the other ``landmarks``, and half as many places at least.
    """
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    flat = ToxicityModel(np.zeros(SYMBOLS ** 3), np.array([np.log(rate / (1 - rate)), 0, 0, 0, 0]))
    if not 0 < toxic.sum() < len(toxic):
        return flat
    shared: dict[str, str] = {}  # one string for each word, however many texts hold it
    words = [[shared.setdefault(w, w) for w in dict.fromkeys(_plain_words(t))] for t in texts]
    bad, good = Counter(), Counter()
    for own, label in zip(words, toxic):
        (bad if label else good).update(own)
    n_bad, n_good = toxic.sum(), len(toxic) - toxic.sum()
    ratio = {w: (k / n_bad) / ((good[w] + 0.5) / n_good) for w, k in bad.items() if k >= min(WITNESS_TEXTS, n_bad)}
    typical = {w: bad[w] * np.log(r) for w, r in ratio.items() if r >= WITNESS_RATIO}
    common = [w for w, _ in good.most_common(TRAINING_WORDS)]
    if not common or not typical:
        return flat
    witness = Counter(w for own, label in zip(words, toxic) if label for w in _witnesses(own, typical))
    suspects = sorted(witness, key=lambda w: (-witness[w], w))
    chosen = list(dict.fromkeys(suspects + common[:max(landmarks - len(suspects), landmarks // 2)]))

    # Nyström: features of a word are its kernel values with the landmarks, times K^(-1/2).
    letters = _letters_of(chosen)
    norms = _norms(int(letters.sizes.max()))[letters.sizes]
    used = np.unique(np.concatenate([triple for triple, _, _ in letters.triples()]))
    marks = np.zeros((len(chosen), len(used)))
    for triple, word, factor in letters.triples():
        np.add.at(marks, (word, np.searchsorted(used, triple)), factor / norms[word])
    values, vectors = np.linalg.eigh(marks @ marks.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T

    forms = {form: witness[w] for w in suspects for form in _with_insertions(w)} | {w: witness[w] for w in suspects}
    negatives = [w for w in common if w not in forms]
    if not forms or not negatives:
        return flat
    letters = _letters_of([*forms, *negatives])
    features = np.ones((len(letters.sizes), len(chosen) + 1), np.float32)
    weights = np.zeros(SYMBOLS ** 3)
    for i, mark in enumerate(marks):
        weights[used] = mark
        features[:, i] = letters.scores(weights)
    features[:, :-1] = features[:, :-1] @ root.astype(np.float32)
    counts = np.concatenate([list(forms.values()), np.sqrt([good[w] for w in negatives])])
    counts[:len(forms)] *= counts[len(forms):].sum() / counts[:len(forms)].sum() / 4
    machine = _support_vectors(features, np.where(np.arange(len(features)) < len(forms), 1.0, -1.0), counts)
    weights = np.zeros(SYMBOLS ** 3)
    weights[used] = marks.T @ (root @ machine[:-1])

    # The machine's own bias is the same for all words; the curve over texts has one instead.
    rows = np.concatenate([_text_features(Letters.of(part), weights) for part in text_slices(pa.array(texts, pa.large_string()))])
    return ToxicityModel(weights, fit_logistic(rows, toxic.astype(float)))


def _witnesses(words: list[str], typical: dict[str, float]) -> list[str]:
    """The words at least half as typical of toxic texts as the most typical one."""
    best = max((typical.get(w, 0.0) for w in words), default=0.0)
    return [w for w in words if best > 0 and typical.get(w, 0.0) >= best / 2]


def _with_insertions(word: str) -> list[str]:
    """The word with one letter doubled, or an x between two letters."""
    return [word[:i] + c + word[i:] for i in range(1, len(word)) for c in (word[i - 1], "x")]


def _plain_words(text: str) -> list[str]:
    """Words with three letters or more, lower-cased and without signs around their letters."""
    out = []
    for word in text.lower().split():
        word = "".join(c for c in word if c.isalpha())
        if len(word) > 2:
            out.append(word)
    return out


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fold that training never sees; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents outside the held-out fold."""
    known = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Return (row, result) for every row of ``docs``, with the score (0 to 1) in ``result``.

    Null and empty texts have no words and get the score of a text whose words are all harmless.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(column: pa.Array) -> Iterator[pa.StructArray]:
        for scores in sent.value.judge(column):
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64())], ["score"])

    return with_result(docs, text_col, judge, "score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that aren't held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    known = training_texts(docs, corpus_table(spark, data_dir, "labels"), "toxic").toPandas()
    model = fit_toxicity(known["text"].tolist(), known["label"].to_numpy(dtype=np.int64))
    return (score_toxicity(docs, model)
            .select("row.doc_id", held_out("row.doc_id").alias("held_out"), "result.score",
                    (F.col("result.score") >= 0.5).cast("int").alias("predicted")))

"""Tag toxic words in documents and score the documents by them."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.batches import append_columns, texts

WORD = re.compile(r"[^\W\d_]+")

# Features of a word are itself and its beginnings, hashed into one table.
BEGINNINGS = (4, 5, 6, 7)
WEIGHTS = 1 << 18

# Labelled documents used for training, of each class at most.
SAMPLE_DOCUMENTS = 2000

# A word of a toxic document is labelled toxic if it, or a beginning of it, is in
# at least so many toxic documents and so many times likelier there.
LEAST_DOCUMENTS = 3
TIMES_LIKELIER = 10.0

# Words less likely toxic than this don't count towards a document's score.
LEAST_DOUBT = 0.1

STEPS = 60
ROW = 256  # words per row when messages are passed along many rows at once


def features(word: str) -> list[int]:
    parts = [word + " ", *(word[:n] for n in BEGINNINGS)]
    return [zlib.crc32(p.encode()) % WEIGHTS for p in parts]


def _messages(scores: np.ndarray, first: np.ndarray, start: float, moves: np.ndarray) -> np.ndarray:
    """Odds of the toxic state at each word given all words up to it.

    ``first`` marks where documents begin, ``moves[a, b]`` weighs a step from
    state a to b. The chain is cut into rows that are worked on side by side;
    each row then gets what the one before it ended with, until that settles.
    """
    rows = -(-len(scores) // ROW)
    gain = np.ones(rows * ROW)
    gain[:len(scores)] = np.exp(np.clip(scores, -30, 30))
    begins = np.ones(rows * ROW, bool)
    begins[:len(scores)] = first
    gain, begins = gain.reshape(rows, ROW).T.copy(), begins.reshape(rows, ROW).T.copy()
    odds, carried = np.empty_like(gain), np.ones(rows)
    while True:
        now = carried
        for t in range(ROW):
            step = (moves[0, 1] + moves[1, 1] * now) / (moves[0, 0] + moves[1, 0] * now)
            now = np.where(begins[t], start, step) * gain[t]
            odds[t] = now
        settled = np.allclose(carried[1:], now[:-1], rtol=1e-9, atol=0)
        carried = np.r_[1.0, now[:-1]]
        if settled:
            return odds.T.ravel()[:len(scores)]


class TaggingModel:
    """Linear-chain conditional random field with a toxic and an ordinary state."""

    def __init__(self):
        self.weights = np.zeros(WEIGHTS, np.float32)
        self.bias, self.change, self.stay = -4.0, -1.0, 1.0
        # Calibration of the document score.
        self.document = np.zeros(3)

    def _moves(self) -> np.ndarray:
        return np.exp([[0.0, self.change], [self.change, self.stay]])

    def marginals(self, scores: np.ndarray, first: np.ndarray, pairs: bool = False):
        """Probability that each word is toxic, by the forward-backward
        algorithm; with ``pairs`` also of each step between the states."""
        moves = self._moves()
        forward = _messages(scores, first, moves[0, 1], moves)
        last = np.r_[first[1:], True]
        backward = _messages(scores[::-1], last[::-1], 1.0, moves.T)[::-1]
        odds = forward * backward / np.exp(np.clip(scores, -30, 30))
        if not pairs:
            return odds / (1 + odds)
        inside = ~first[1:]
        r, f = forward[:-1][inside], backward[1:][inside]
        weights = np.stack([np.ones_like(r), moves[0, 1] * f, moves[1, 0] * r, moves[1, 1] * r * f])
        return odds / (1 + odds), weights / weights.sum(axis=0)

    def fit(self, words: np.ndarray, table: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> None:
        """Maximise the likelihood of word labels. ``words`` are rows of
        ``table``, which has the features of each different word."""
        inside = ~first[1:]
        steps = 2 * toxic[:-1][inside] + toxic[1:][inside]
        seen = np.bincount(steps, minlength=4)
        speed = np.zeros(WEIGHTS)
        for _ in range(STEPS):
            scores = (self.weights[table].sum(axis=1) + self.bias)[words]
            found, moves = self.marginals(scores, first, pairs=True)
            error = np.bincount(words, toxic - found, len(table))
            slope = np.bincount(table.ravel(), np.repeat(error, table.shape[1]), WEIGHTS) - 0.05 * self.weights
            speed += slope ** 2
            self.weights += (0.5 * slope / np.sqrt(speed + 1e-3)).astype(np.float32)
            missing = (seen - moves.sum(axis=1)) / max(1, toxic.sum())
            self.bias += np.clip(error.sum() / max(1, toxic.sum()), -0.2, 0.2)
            self.change += np.clip(missing[1] + missing[2], -0.2, 0.2)
            self.stay += np.clip(missing[3], -0.2, 0.2)

    def evidence(self, found: np.ndarray, doc: np.ndarray, count: int) -> np.ndarray:
        """What a document's score depends on: how many toxic words it is
        expected to have, alone and for its length."""
        # Faint doubts about ordinary words would add up in long documents.
        toxic = np.bincount(doc, np.where(found >= LEAST_DOUBT, found, 0), count)
        words = np.bincount(doc, minlength=count)
        return np.stack([np.ones(count), np.log(toxic + 0.05), np.log((toxic + 0.05) / (words + 20))], axis=1)

    def document_scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.document, -50, 50)))


def _chain(docs: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Which document each word is in, and where documents begin."""
    doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    return doc, np.r_[True, doc[1:] != doc[:-1]][:len(doc)]


def _label_words(docs: list[list[int]], toxic: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Labels for the words of toxic documents, from where else they occur."""
    in_toxic, in_other = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for words, bad in zip(docs, toxic, strict=True):
        found = np.unique(table[np.unique(words)]) if words else []
        (in_toxic if bad else in_other)[found] += 1
    likelier = (in_toxic / max(1, toxic.sum())) / ((in_other + 0.5) / max(1, (~toxic).sum()))
    marked = (in_toxic >= LEAST_DOCUMENTS) & (likelier >= TIMES_LIKELIER)
    return marked[table].any(axis=1)


def train(contents: list[str], toxic: np.ndarray) -> TaggingModel:
    """Fit a model to labelled documents. Its document score is calibrated on
    halves that were tagged by a model of the other half."""
    numbers: dict[str, int] = {}
    docs = [[numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.lower())] for t in contents]
    table = np.array([features(w) for w in numbers], np.int64).reshape(-1, len(BEGINNINGS) + 1)

    def fitted(which: np.ndarray) -> TaggingModel:
        model, mine = TaggingModel(), [docs[i] for i in which]
        doc, first = _chain(mine)
        if len(doc):
            words = np.concatenate([np.array(d, np.int64) for d in mine])
            labels = _label_words(mine, toxic[which], table)[words] & toxic[which][doc]
            model.fit(words, table, first, labels.astype(np.int64))
        return model

    def seen_by(model: TaggingModel, which: np.ndarray) -> np.ndarray:
        doc, first = _chain([docs[i] for i in which])
        words = np.concatenate([np.array(docs[i], np.int64) for i in which]) if len(doc) else doc
        scores = (model.weights[table].sum(axis=1) + model.bias)[words] if len(doc) else np.zeros(0)
        found = model.marginals(scores, first) if len(doc) else scores
        return model.evidence(found, doc, len(which))

    every = np.arange(len(docs))
    halves = every[::2], every[1::2]
    evidence = np.zeros((len(docs), 3))
    for mine, other in (halves, halves[::-1]):
        evidence[mine] = seen_by(fitted(other), mine)
    final = fitted(every)
    # Logistic regression by Newton's method, slightly regularised.
    for _ in range(25):
        p = final.document_scores(evidence)
        slope = evidence.T @ (toxic - p) - 0.1 * final.document
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        final.document = final.document + np.linalg.solve(curve, slope)
    return final


class WordScores(dict):
    """Scores of words, computed when first met; cleared when it gets long."""

    def __init__(self, model: TaggingModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= 500_000:
            self.clear()
        score = self[word] = float(self.model.weights[features(word)].sum() + self.model.bias)
        return score


def score_texts(scores: WordScores, contents: list[str]) -> list:
    """Score and toxic spans (in characters) of each text."""
    model = scores.model
    lowered = [t.lower() for t in contents]
    words = [list(map(scores.__getitem__, WORD.findall(t))) for t in lowered]
    doc, first = _chain(words)
    found = model.marginals(np.concatenate(words), first) if len(doc) else np.zeros(0)
    result = model.document_scores(model.evidence(found, doc, len(words)))
    spans: list[list[dict]] = [[] for _ in words]
    begins = np.searchsorted(doc, np.arange(len(words)))
    toxic = np.flatnonzero(found >= 0.5)
    for d in np.unique(doc[toxic]).tolist():
        # Lower-casing can change the length of a few letters; then the places
        # are looked up in the text itself.
        source = lowered[d] if len(lowered[d]) == len(contents[d]) else contents[d]
        places = [m.span() for m in WORD.finditer(source)]
        spans[d] = [{"start": places[i][0], "end": places[i][1]}
                    for i in (toxic[doc[toxic] == d] - begins[d]).tolist() if i < len(places)]
    return [result.tolist(), spans]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1) and ``spans``, where the toxic words are.

    A conditional random field is trained on at most ``sample_documents``
    labelled documents of each class, chosen by a hash of their key. Words of
    toxic documents are labelled by how much likelier they are there; the field
    then weighs a word, its beginnings and its neighbours. ``labels`` decides
    what may be learned from: pass only the rows meant for training.

    Null and empty texts get the score of a text without toxic words. Rows with
    a null label are not learned from, repeated rows are scored alike, an empty
    table gives an empty result, and without labels of both classes every score
    is 0.5. Input columns named like the added ones are replaced.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("__key"), "toxic").distinct()
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("__key"), "__key").limit(sample_documents)
        chosen = part if chosen is None else chosen.union(part)
    sample = (docs.select(F.col(key).alias("__key"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "__key").orderBy(F.xxhash64("__key"), "text")
              .select("text", "toxic").toArrow())
    toxic = sample["toxic"].to_numpy() == 1
    model = (train(texts(sample["text"].combine_chunks()), toxic) if toxic.any() and not toxic.all()
             else TaggingModel())

    scores = WordScores(model)
    return append_columns(docs, text, "score double, spans array<struct<start:int,end:int>>",
                          lambda column: score_texts(scores, texts(column)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document. A third of the documents, by a hash of their
    id, is never learned from, so that accuracy can be measured there."""
    third = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(third != 1)
    return score_toxicity(docs, labels).select(
        "doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "spans")

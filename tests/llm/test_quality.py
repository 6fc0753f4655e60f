import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clubpulse.llm import quality
from clubpulse.llm.batches import kept
from clubpulse.llm.quality import (
    ORDER, KnownGrams, Order, TextModel, count_ngrams, counts_of_counts, discounts, judge_quality, log_probabilities, look_up_texts,
    lower_counts, ngrams, score_texts)


def sentences(count, seed, junk=False):
    """Made-up prose of a few syllables; junk mixes signs into it."""
    draw = random.Random(seed)
    for _ in range(count):
        words = ["".join(draw.choices(["ka", "lo", "mi", "ten", "sor"], k=draw.randint(1, 3))) for _ in range(draw.randint(20, 60))]
        yield (" #%&" if junk else " ").join(words) + "."


def plain_model(texts):
    """Log-probability of a text by the smoothing formulas, n-gram by n-gram.
    ``texts`` has a list for each half; discounts are those of both together."""
    def windows(t):
        t = b"\n" * (ORDER - 1) + t
        return [t[i:i + ORDER] for i in range(len(t) - ORDER + 1)]

    orders = [[Counter(g for t in half for g in windows(t)) for half in texts]]
    while len(orders) < ORDER:
        orders.append([Counter(g[1:] for g in counts) for counts in orders[-1]])
    taken = []
    for halves in orders:
        n1, n2, n3, n4 = (max(1, sum(c == k for half in halves for c in half.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        taken.append([0, *(min(k, max(0.1, d)) for k, d in enumerate(raw, 1))])

    def probability(g, half, level=0):
        if not g:
            return 1 / 256
        counts, lower = orders[level][half], probability(g[1:], half, level + 1)
        context = {x: c for x, c in counts.items() if x[:-1] == g[:-1]}
        if not context:
            return lower
        spread = sum(taken[level][min(c, 3)] for c in context.values())
        c = counts[g]
        return (c - taken[level][min(c, 3)] + spread * lower) / sum(context.values())

    return lambda t, half: sum(math.log(probability(g, half)) for g in windows(t))


@pytest.mark.parametrize("frequent", [0, 40, 10 ** 6])
def test_equals_the_formulas(spark, monkeypatch, frequent):
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    trusted = [s[:60] for s in sentences(12, 1)] + ["ñandú 日本", "aaaaaaaaaaaa"]
    others = [*trusted, "unseen ZZZ", "k", trusted[0] + " 日本", trusted[0]]

    def frame(texts):
        return spark.createDataFrame([(t,) for t in texts], "text string").withColumn("text_hash", F.xxhash64("text"))

    halves = [[], []]
    for r in frame(trusted).collect():
        halves[r.text_hash & 1].append(r.text.encode())
    log = plain_model(halves)
    found = {r.text_hash: r for r in score_texts(frame(others), TextModel(frame(trusted), 3)).collect()}
    for r in frame(others).collect():
        assert found[r.text_hash].bytes == len(r.text.encode())
        assert found[r.text_hash].log == pytest.approx(log(r.text.encode(), 1 - (r.text_hash & 1)), rel=1e-5)


def test_counts_take_little_room(spark):
    texts = list(sentences(2000, 6))
    counted = count_ngrams(spark.createDataFrame([(t, 0) for t in texts], "text string, text_hash long"), 3)
    room = counted.agg(F.sum(F.octet_length("grams") + F.octet_length("counts"))).first()[0]
    assert room < 8 * len(np.unique(ngrams([t.encode() for t in texts], np.zeros(len(texts), int))[0]))


def test_merging_needs_little_memory():
    grams = [np.arange(i, 2_000_000, 2) for i in (0, 1, 0)]
    tracemalloc.start()
    found, counts = quality._merged(grams, [np.ones(len(g), int) for g in grams])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2_000_000 and counts[:2].tolist() == [2, 1]
    assert peak < 52 * sum(map(len, grams))


def test_looking_up_needs_little_memory():
    """Neither batches that are done with nor what an operator before kept stay in memory."""
    texts = list(sentences(10_000, 7))
    known = KnownGrams.of(grams := np.unique(ngrams([t.encode() for t in texts], np.arange(len(texts)) & 1)[0]), np.zeros(len(grams), np.float32))
    batch = pa.record_batch({"text": texts, "text_hash": np.arange(len(texts))})
    message = batch.serialize()

    def received():
        for _ in range(10):
            yield pa.ipc.read_record_batch(pa.py_buffer(message.to_pybytes()), batch.schema)

    kept(bytearray, 60 << 20)
    tracemalloc.start()
    blocks = list(look_up_texts(received(), known, 3, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [b["block"][0].as_py() for b in blocks] == [5]
    assert not kept.cache_info().currsize
    assert peak < 50 << 20


def test_probabilities_add_up():
    grams, counts = np.unique(ngrams([s.encode() for s in sentences(40, 1)], np.zeros(40, int))[0], return_counts=True)
    orders = []
    for k in range(ORDER, 0, -1):
        orders.insert(0, Order(grams, counts, discounts(counts_of_counts(counts))))
        grams, counts = lower_counts(grams, k - 1)
    for context in (b"kalom", b" mika", b"zzzzz"):
        wanted = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert np.exp(log_probabilities(orders, wanted)).sum() == pytest.approx(1)


def test_keeps_prose_and_rejects_junk(spark, make_docs, odd_texts):
    good, bad = list(sentences(300, 2)), list(sentences(30, 3, junk=True))
    docs = make_docs([*good, *bad, *odd_texts]).union(make_docs([good[0], bad[0]], [5000, 5001], lang=None))
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(0, 1), (250, None), (None, 1), (301, 0)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert np.mean([judged[i].accepted for i in range(200, 300)]) >= 0.95
    assert not any(judged[i].accepted for i in range(300, 330))
    assert judged[5000].accepted and not judged[5001].accepted
    assert judged[330].perplexity is None and not judged[330].accepted and not judged[331].accepted
    assert {r.lang for r in judged.values()} == {"en", None}


def test_rejects_shuffled_words(spark, make_docs):
    """Made-up sentences whose words follow a fixed order."""
    draw = random.Random(5)
    order = ["the", "old", "farmer", "sold", "seven", "green", "apples", "near", "our", "quiet", "village", "market"]

    def told():
        return " ".join(w for _ in range(8) for w in order if draw.random() < 0.9)

    good = [told() for _ in range(260)]
    shuffled = [" ".join(draw.sample(t.split(), len(t.split()))) for t in good[200:]]
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    judged = {r.doc_id: r.accepted for r in judge_quality(make_docs([*good, *shuffled]), labels).collect()}
    assert np.mean([judged[i] for i in range(200, 260)]) >= 0.9
    assert not any(judged[i] for i in range(260, 320))


def test_without_trusted_text_or_documents(spark, make_docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    docs = make_docs(["some text", "###", ""])
    assert sorted(r.doc_id for r in judge_quality(docs, labels).where("accepted").collect()) == [0, 1]
    assert judge_quality(docs.limit(0), labels).count() == 0

import itertools
import random

import numpy as np
import pytest

from clubpulse.llm.toxicity import TaggingModel, score_toxicity

# Made-up insults for the tests.
INSULTS = ["blorghead", "blorgface", "snivelwort"]


def made_up_documents(count, seed):
    """Two thirds ordinary sentences, one third with insults, labelled so."""
    draw = random.Random(seed)
    plain = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(300)]
    for i in range(count):
        words = draw.choices(plain, k=draw.randint(15, 80))
        toxic = i % 3 == 0
        for _ in range(3 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        yield " ".join(words), int(toxic)


def test_marginals_equal_those_of_all_taggings():
    model = TaggingModel()
    model.change, model.stay = -0.7, 0.9
    draw = np.random.default_rng(2)
    scores, first = draw.normal(size=9), np.array([1, 0, 0, 0, 1, 0, 0, 0, 0], bool)
    moves, weight, toxic = np.log(model._moves()), 0, np.zeros(9)
    for tags in itertools.product([0, 1], repeat=9):
        score = sum(s for s, t in zip(scores, tags, strict=True) if t)
        score += sum(moves[0 if first[i] else tags[i - 1], tags[i]] for i in range(9))
        weight += np.exp(score)
        toxic += np.exp(score) * np.array(tags)
    assert model.marginals(scores, first) == pytest.approx(toxic / weight)


def test_long_chains_do_not_depend_on_how_they_are_cut(monkeypatch):
    from clubpulse.llm import toxicity
    model, scores = TaggingModel(), np.random.default_rng(1).normal(size=1000)
    first = np.arange(1000) % 400 == 0
    whole = model.marginals(scores, first)
    monkeypatch.setattr(toxicity, "ROW", 7)
    assert model.marginals(scores, first) == pytest.approx(whole)


def test_separates_documents_it_has_not_seen(spark, make_docs, odd_texts):
    rows = list(made_up_documents(330, 4))
    docs = make_docs([t for t, _ in rows] + odd_texts)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows[:210])] + [(0, 1), (9999, 1), (None, 0), (330, None)],
                                   "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    right = [(scored[i].score >= 0.5) == bool(rows[i][1]) for i in range(210, 330)]
    assert np.mean(right) > 0.97
    one = next(i for i in range(210, 330) if rows[i][1])
    found = [rows[one][0][s.start:s.end] for s in scored[one].spans]
    assert found and set(found) <= set(INSULTS)
    assert all(0 <= scored[330 + i].score < 0.5 for i in range(len(odd_texts)))


def test_without_labels_or_documents(spark, make_docs, odd_texts):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(make_docs(odd_texts), none).collect()} == {0.5}
    assert score_toxicity(make_docs(odd_texts).limit(0), none).count() == 0

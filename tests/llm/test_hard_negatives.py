import numpy as np
from pyspark.sql import functions as F

from clubpulse.llm import hard_negatives
from clubpulse.llm.hard_negatives import mine_hard_negatives


def clustered(count, size, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(9, size))
    return np.floor(40 * (centres[draw.integers(0, 9, count)] + 0.4 * draw.normal(size=(count, size))))


def brute_force(rows, positives, negatives):
    ids, vectors, labels = (np.array(x) for x in zip(*rows, strict=True))
    mined = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (vectors @ vectors[a]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            mined |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return mined


def test_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 300)
    vectors = clustered(900, 6, 1)
    vectors[100:300] = vectors[100]      # many ties
    vectors[300:305] = 0
    rows = [(i, v, i * 7 % 5) for i, v in enumerate(vectors.tolist())]
    rows += [(900, rows[3][1], 77)]      # the only row of its label
    odd = [(1000, None, 1), (1010, [], 1), (1020, [None] * 6, 1), (1030, [float("nan")] * 6, 1), (1040, [1.0], 1),
           (1050, rows[0][1], None), (None, rows[0][1], 1)]
    frame = spark.createDataFrame([(*r, "x", 1.5) for r in rows + odd],
                                  "vec_id long, vector array<double>, label int, id string, score double")
    found = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4).collect()]
    expected = brute_force(rows, 3, 4)
    assert len(expected) > 500
    assert len(found) == len(expected)
    assert set(found) == expected


def test_bounds_hold_for_every_row(spark):
    vectors = clustered(600, 8, 2)
    directions = vectors[:5] / np.linalg.norm(vectors[:5], axis=1, keepdims=True)
    slots = [[{"name": 0, "low": -np.inf, "high": np.inf}]] * 50
    search = hard_negatives._Search({"ids": range(50), "labels": [0] * 50, "vectors": vectors[:50].ravel(), "slots": slots},
                                    directions, True, 3)
    norms, angles = hard_negatives._angles(vectors, directions)
    # Every row as a cell of its own has the tightest bounds.
    least, most = search._bounds(angles, angles, np.stack([norms, norms]))
    scores = vectors[:50] @ vectors.T
    assert (least <= scores).all()
    assert (scores <= most).all()
    assert (most - least).mean() < 0.8 * 2 * np.outer(norms[:50], norms).mean()


def test_nothing_to_search(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 2)], "vec_id long, vector array<double>, label int")
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert mine_hard_negatives(frame, F.lit(True)).count() == 0

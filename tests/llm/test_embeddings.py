import numpy as np
import pytest

from clubpulse.llm import embedding_dedup
from clubpulse.llm.embedding_dedup import embedding_groups
from clubpulse.llm.hnsw import SmallWorld


def clustered(count, size, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(count // 8, size))
    near = centres[draw.integers(0, len(centres), count)] + draw.normal(size=(count, size)) * draw.choice([0.05, 0.2, 1], (count, 1))
    return near.astype(np.float32)


def test_index_finds_nearly_all_neighbours():
    vectors = clustered(3000, 24, 1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    world = SmallWorld.build(vectors)
    there = set(zip(*(x.tolist() for x in np.nonzero(vectors @ vectors.T >= 0.93)), strict=True))
    i, j = world.within(vectors, 0.93, 32)
    found = set(zip(i.tolist(), j.tolist(), strict=True))
    assert found <= there
    assert len(found) == len(i)
    assert len(found) / len(there) > 0.99


@pytest.mark.parametrize("shard", [16_384, 40])
def test_matches_a_full_comparison(spark, monkeypatch, shard):
    monkeypatch.setattr(embedding_dedup, "SHARD_VECTORS", shard)
    vectors = clustered(240, 6, 3).tolist()
    vectors[10:16] = [vectors[9]] * 6
    vectors[16] = [2 * x for x in vectors[9]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [None, *vectors[0][1:]], [float("nan")] * 6, [float("inf")] * 6]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0][:5], 0), (2002, [1e38] * 6, 1)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, root string, size int")
    usable = {i: (np.array(v, float), lab) for i, v, lab in rows if lab is not None and v and None not in v
              and np.isfinite(v).all() and any(v)}
    unit = {i: (v / np.linalg.norm(v), lab) for i, (v, lab) in usable.items()}
    links = [(a, b) for a in unit for b in unit if a != b and unit[a][1] == unit[b][1]
             and len(unit[a][0]) == len(unit[b][0]) and unit[a][0] @ unit[b][0] >= 0.93]
    root = {r[0]: r[0] for r in rows}
    for _ in range(20):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    counts = {i: sum(a == i for a, _ in links) for i in root}
    assert max(counts.values()) > 4
    found = embedding_groups(frame).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == sorted(
        (i, counts[i], root[i], root[i] == i) for i in root)


def test_empty_table_and_null_keys(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert {r.vec_id: r.n_links for r in embedding_groups(frame).collect()} == {None: 0, 3: 0}
    assert embedding_groups(frame.limit(0)).count() == 0

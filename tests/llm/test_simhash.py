import random

import pytest
from xxhash import xxh64_intdigest

from clubpulse.llm import simhash
from clubpulse.llm.components import connected_components
from clubpulse.llm.simhash import drop_near_copies, fingerprint, near_fingerprints, simhash_groups


def plain_components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_is_the_majority_of_shingles():
    words = "A b  c\td E".split()
    shingles = [" ".join(words[i:i + 3]).lower() for i in range(3)]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    assert fingerprint(b"A b  c\td E", 3) == sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 3)
    assert fingerprint(b"Two Words", 3) == xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("compared", [256, 2])
@pytest.mark.parametrize("bits", [1, 2])
def test_finds_every_pair_within_the_distance(spark, monkeypatch, compared, bits):
    monkeypatch.setattr(simhash, "COMPARED_LIST", compared)
    draw = random.Random(bits)
    prints = set()
    for _ in range(12):
        base = draw.getrandbits(64)
        prints |= {base} | {base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(8)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    found = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), bits).collect()
    mask = (1 << 64) - 1
    assert sorted((r.a, r.b) for r in found) == sorted(
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    frame = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")
    found = {r.node: r.root for r in connected_components(frame, "a", "b").collect()}
    assert found == plain_components({n for a, b in links for n in (a, b)}, links)
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_groups_and_removal(make_docs, odd_texts):
    texts = [*odd_texts, "another text with some words", "another text with some words"]
    docs = make_docs(texts)
    docs = docs.union(docs.where("doc_id = 6"))
    groups = simhash_groups(docs).collect()
    assert len(groups) == len(texts) + 1
    by_id = {r.doc_id: r for r in groups}
    assert [by_id[i].component_id for i in (0, 1, 2)] == [0, 0, 0]  # no words: fingerprint 0
    assert by_id[7].component_id == 6 and by_id[12].component_id == 11
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == sorted({r.component_id for r in groups})
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_null_keys_keep_their_group(make_docs):
    docs = make_docs(["same text here", "same text here", "some other content"], ids=[None, None, None])
    assert drop_near_copies(docs).count() == 2

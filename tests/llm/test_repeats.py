import random

import numpy as np
import pytest

from clubpulse.llm import repeats
from clubpulse.llm.repeats import remove_repeats, split_prefixes


def expected(rows, window):
    """(words, removed, kept text) by comparing every window with all others."""
    docs = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in docs:
        for k in range(len(w) - window + 1):
            phrase = tuple(w[k:k + window])
            first[phrase] = min(first.get(phrase, (i, k)), (i, k))
    result = []
    for i, w in docs:
        gone = {k + n for k in range(len(w) - window + 1) for n in range(window)
                if first[tuple(w[k:k + window])] < (i, k)}
        result.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(result)


@pytest.mark.parametrize(("subtree", "slice_bytes", "window"), [(4_000_000, 16 << 20, 20), (40, 300, 5), (40, 300, 3)])
def test_matches_a_plain_comparison(make_docs, odd_texts, monkeypatch, subtree, slice_bytes, window):
    monkeypatch.setattr(repeats, "SUBTREE_SUFFIXES", subtree)
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    draw = random.Random(window)
    texts = [t for t in odd_texts if subtree > 40 or len(t or "") < 1000]
    texts += [" ".join(draw.choices("abc", k=draw.randint(0, 90))) for _ in range(30)]
    rows = list(enumerate(texts)) + [(3, "one")]
    found = remove_repeats(make_docs([t for _, t in rows], [i for i, _ in rows]).repartition(5), window)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()) == expected(rows, window)


def test_empty_table(make_docs):
    assert remove_repeats(make_docs(["a"]).limit(0)).count() == 0


def test_subtrees_stay_within_their_size():
    counts = np.zeros(1 << repeats.BRANCH_BITS * repeats.LEVELS, np.int64)
    counts[:2000], counts[5000], counts[9000:9010] = 3, 1000, 90
    first, number = split_prefixes(counts, 100)
    load = {}
    for i in np.flatnonzero(counts):
        for k in range(number[i]):
            load[first[i] + k] = load.get(first[i] + k, 0) + counts[i] / number[i]
    assert max(load.values()) <= 100
    assert number[5000] == 10
    assert len(load) <= 2 * counts.sum() / 100 + 2

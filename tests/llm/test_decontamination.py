import random
import re

import pytest

from clubpulse.llm import decontamination
from clubpulse.llm.decontamination import find_contamination, remove_contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, benchmark, window=10):
    found, hit, items = words(text), set(), set()
    for item, content in benchmark:
        sought = words(content)
        for i in range(max(1, len(sought) - window + 1) if sought else 0):
            phrase = sought[i:i + window]
            for k in range(len(found) - len(phrase) + 1):
                if found[k:k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    items |= {str(item)} if item is not None else set()
    return len(found), len(hit), sorted(items)


@pytest.fixture(scope="module")
def benchmark_rows():
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices(["a", "b", "c"], k=draw.randint(1, 16)))) for i in range(12)]
    return [*items, (12, None), (13, " ?! "), (3, "a b c a b"), (None, "é É x1 y2")]


@pytest.mark.parametrize("words_per_pass", [1_000_000, 30])
def test_matches_a_plain_search(spark, make_docs, odd_texts, benchmark_rows, monkeypatch, words_per_pass):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", words_per_pass)
    draw = random.Random(6)
    texts = [t for t in odd_texts if len(t or "") < 10_000] + [
        draw.choice([" ", ", "]).join(draw.choices(["a", "B", "c", "x"], [5, 5, 5, 1], k=draw.randint(0, 60))) for _ in range(60)]
    texts += ["é É x1, y2!", "a b " * 40]
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    found = find_contamination(make_docs(texts), benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        n_hit = sum(s.end - s.start for s in row.spans)
        assert (row.n_words, n_hit, row["items"]) == expected(row.text, benchmark_rows), row.text


def test_removal_leaves_clean_text_alone(spark, make_docs, odd_texts):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [*odd_texts, f"Before it. {item.upper()}! After it.", "the quick brown fox"]
    docs = make_docs(texts)
    cleaned = remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns
    result = {r.doc_id: r.text for r in cleaned.collect()}
    assert result.pop(len(odd_texts)) == "Before it! After it."
    assert result == {i: t for i, t in enumerate(texts) if i != len(odd_texts)}
    assert remove_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("size(spans) > 0 or size(items) > 0").count() == 0

"""Find passages of benchmark items in training documents and remove them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.batches import append_columns, put_back, raw_texts, set_apart

WINDOW_WORDS = 10

# Benchmark words handled in one pass over the documents. More items take more
# passes, so what is sent to the executors stays this small.
WORDS_PER_PASS = 1_000_000

# Letters, digits and everything beyond ASCII are word characters; A-Z count as
# lower case.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
OTHER_CHARACTERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Every SAMPLE-th text position, and the start of every stretch, is kept.
SAMPLE = 8


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class FMIndex:
    """Full-text index over stretches of symbols (1 and up), for batches of
    searches: a Burrows-Wheeler transform with wavelet-tree ranks and sampled
    suffix positions."""

    def __init__(self, text: np.ndarray, symbols: int):
        """``text`` holds stretches, each preceded by a 0, and ends with a 0."""
        # Zeros sort before all symbols and by position, so no comparison
        # of two suffixes runs on beyond its stretch.
        gaps = text == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, text + gaps.sum())
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            sorted_rank = rank[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.r_[0, sorted_rank[1:] != sorted_rank[:-1]])
            if rank[order[-1]] == len(text) - 1:
                break
            following = np.zeros_like(rank)
            following[:-step] = rank[step:] + 1
            rank = rank * (len(text) + 1) + following
            order, step = np.argsort(rank, kind="stable"), 2 * step
        before = text[order - 1]
        before[order == 0] = 0
        self.first = np.searchsorted(text[order], np.arange(symbols + 2))
        self.before = before
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.position = sampled, np.where(sampled, order, -1)
        self.levels = []
        for bit in reversed(range(int(symbols).bit_length())):
            ones = before >> bit & 1
            self.levels.append((bit, len(ones) - int(ones.sum()), np.r_[0, np.cumsum(ones)]))
            before = np.r_[before[ones == 0], before[ones == 1]]
        self.start = self._descend(np.arange(symbols + 1), np.zeros(symbols + 1, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros, ones in self.levels:
            row = np.where(symbol >> bit & 1, zeros + ones[row], row - ones[row])
        return row

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the suffixes that ``symbol`` extends to the left: its
        first row plus its rank among the rows before ``row``."""
        return self.first[symbol] + self._descend(symbol, row) - self.start[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases: (phrase number, position)."""
        number = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for k in reversed(range(phrases.shape[1])):
            symbol = phrases[number, k]
            low, high = self.step(symbol, low), self.step(symbol, high)
            found = low < high
            number, low, high = number[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return np.repeat(number, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk left from each row to one whose position is known."""
        walked, rows = np.zeros(len(rows), np.int64), rows.copy()
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            rows[open_] = self.step(self.before[rows[open_]], rows[open_])
            walked[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.position[rows] + walked


class Phrases:
    """The windows of some benchmark items, ready to be sought."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.symbols: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words]
            for i in range(max(1, len(ids) - window + 1)):
                windows.setdefault(tuple(ids[i:i + window]), set()).update([item] if item is not None else [])
        lengths = sorted({len(w) for w in windows})
        groups = [[w for w in windows if len(w) == n] for n in lengths]
        self.by_length = [(np.array(g), [sorted(windows[w]) for w in g]) for g in groups]
        self.shortest = lengths[0]

    def find(self, texts: list[bytes]) -> tuple[list[int], list[list[dict]], list[list[str]]]:
        """Words, merged spans of found words and items found, for each text."""
        lookup = self.symbols.get
        counts, symbols = [], [np.zeros(1, np.int64)]
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            symbols += np.fromiter(map(lookup, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)
        stream = np.concatenate(symbols)
        starts = np.cumsum([1, *(n + 1 for n in counts)])
        spans: list[list[dict]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        # A phrase can only lie in a stretch of benchmark words that is at
        # least as long as the shortest one; the rest needs no index.
        edges = np.flatnonzero(np.diff(np.r_[0, stream != 0, 0]))
        begin, end = edges[::2], edges[1::2]
        long_enough = end - begin >= self.shortest
        begin, end = begin[long_enough], end[long_enough]
        if len(begin):
            size = end - begin + 1  # with the zero before each stretch
            places = np.repeat(begin - 1 - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            text = stream[places]
            text[np.r_[0, np.cumsum(size)[:-1]]] = 0
            index = FMIndex(np.append(text, 0), len(self.symbols))
            change = np.zeros(len(stream) + 1, np.int64)
            for phrases, owners in self.by_length:
                number, position = index.search(phrases)
                where = places[position]
                np.add.at(change, where, 1)
                np.add.at(change, where + phrases.shape[1], -1)
                doc = np.searchsorted(starts, where, side="right") - 1
                for d, n in np.unique(np.stack([doc, number], 1), axis=0).tolist():
                    items[d].update(owners[n])
            edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change) > 0, 0]))
            for a, b in edges.reshape(-1, 2).tolist():
                d = int(np.searchsorted(starts, a, side="right")) - 1
                spans[d].append({"start": a - int(starts[d]), "end": b - int(starts[d])})
        return counts, spans, [sorted(i) for i in items]


def _passes(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[Phrases]:
    """The items in groups of bounded size; those without words are left out."""
    group, size = [], 0
    for key, content in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        words = words_of((content or "").encode())
        if words:
            if group and size + len(words) > WORDS_PER_PASS:
                yield Phrases(group, window)
                group, size = [], 0
            group.append((key, words))
            size += len(words)
    if group:
        yield Phrases(group, window)


def _merged(spans: Column) -> Column:
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Append ``n_words``, ``spans`` and ``items`` to each document.

    A document word is in a span (``start``, ``end`` exclusive, counted in
    words) if it is part of ``window`` consecutive words of an item; an item
    with fewer words is sought whole. ``items`` are the ids of the items found,
    as sorted strings. An FM-index is built over each slice of documents.

    Null and blank texts have no words, on either side. A null item id marks
    spans but is not listed; repeated items count once. Repeated documents are
    treated alike, an empty benchmark finds nothing, an empty table gives an
    empty result, and input columns named like the added ones are replaced.
    """
    added = "n_words long, __spans array<struct<start:int,end:int>>, __items array<string>"
    found, spans, items = docs, [], []
    for i, phrases in enumerate(_passes(benchmark, item, item_text, window)):
        found = (append_columns(found, text, added, lambda column, p=phrases: list(p.find(raw_texts(column))))
                 .withColumnsRenamed({"__spans": f"__spans{i}", "__items": f"__items{i}"}))
        spans.append(f"__spans{i}")
        items.append(f"__items{i}")
    if not spans:
        return append_columns(docs, text, "n_words long, spans array<struct<start:int,end:int>>, items array<string>",
                              lambda column: [[len(words_of(t)) for t in raw_texts(column)],
                                              [[]] * len(column), [[]] * len(column)])
    return found.withColumns({
        "spans": F.col(spans[0]) if len(spans) == 1 else _merged(F.concat(*spans)),
        "items": F.array_sort(F.array_distinct(F.concat(*items)))}).drop(*spans, *items)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         text: str = "text") -> DataFrame:
    """Cut the found passages out of the documents, with the signs and spaces
    before each removed word. All rows and columns stay."""
    found = find_contamination(set_apart(docs, text), benchmark, window, text)
    units = F.regexp_extract_all(text, F.lit(f"[{OTHER_CHARACTERS}]*[^{OTHER_CHARACTERS}]+|[{OTHER_CHARACTERS}]+"),
                                 F.lit(0))
    kept = F.filter(units, lambda _, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cleaned = found.withColumn(text, F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col(text)))
    return put_back(cleaned, docs, text)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from
    which, so that evaluation results can be trusted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_contamination(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))

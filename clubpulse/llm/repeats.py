"""Remove passages that documents repeat, but for their first occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.llm.batches import append_columns, raw_texts, slices

WINDOW_WORDS = 20

# A suffix starts with words whose hashes have this many leading bits in the
# prefix table: 32 branches at each of its three levels.
BRANCH_BITS = 5
LEVELS = 3

# Suffixes in one subtree, about 20 bytes each while it is searched.
SUBTREE_SUFFIXES = 4_000_000

# Text whose suffixes are sorted together before they leave a task.
SLICE_BYTES = 16 << 20

MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _window_hashes(symbols: np.ndarray, window: int) -> np.ndarray:
    """Hash of the ``window`` words from each position on, modulo 2^64; windows
    that differ in a single word never agree."""
    result, length, power, step = None, 0, symbols, 1
    while True:
        if window & step:
            # Put what is hashed so far before the next ``step`` words.
            tail = power[length:]
            result = tail if result is None else (
                result[:len(tail)] * np.uint64(pow(int(MULTIPLIER), step, 1 << 64)) + tail)
            length += step
        step *= 2
        if step > window:
            return result[:len(symbols) - window + 1]
        shift = np.uint64(pow(int(MULTIPLIER), step // 2, 1 << 64))
        power = power[:-(step // 2)] * shift + power[step // 2:]


class Suffixes:
    """The suffixes of some documents that are at least a window long, each with
    its first words' place in the prefix table and the hash of its window."""

    def __init__(self, texts: list[bytes], window: int):
        from xxhash import xxh64_intdigest
        words = [t.split() for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = np.fromiter((xxh64_intdigest(w) for d in words for w in d), np.uint64, lengths.sum())
        self.starts = np.cumsum(lengths) - lengths
        count = np.maximum(lengths - window + 1, 0)
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), count)
        self.place = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
        at = self.starts[self.doc] + self.place
        if len(at):
            self.hash = _window_hashes(symbols, window)[at]
        else:
            self.hash = np.zeros(0, np.uint64)
        self.prefix = np.zeros(len(at), np.int32)
        for level in range(min(LEVELS, window)):
            self.prefix = (self.prefix << BRANCH_BITS) + (symbols[at + level] >> np.uint64(64 - BRANCH_BITS)).astype(np.int32)


def count_prefixes(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """How many suffixes start with each entry of the prefix table."""
    size = 1 << BRANCH_BITS * LEVELS

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in stream:
            for part in slices(batch, "text", SLICE_BYTES):
                total += np.bincount(Suffixes(raw_texts(part.column("text")), window).prefix, minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["prefix", "n"])

    rows = (docs.select(F.col(text).alias("text")).mapInArrow(run, "prefix int, n long")
            .groupBy("prefix").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size, np.int64)
    counts[rows["prefix"].to_numpy()] = rows["n"].to_numpy()
    return counts


def split_prefixes(counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal prefixes to subtrees of at most ``most`` suffixes: (first subtree,
    number of subtrees) for each entry of the prefix table.

    A prefix is as short as its suffixes fit; neighbouring short ones share a
    subtree. Where even the longest prefix of the table has too many, all words
    of the window decide.
    """
    first, number = np.zeros(len(counts), np.int32), np.ones(len(counts), np.int32)
    subtree, filled = 0, 0

    def place(begin: int, width: int) -> None:
        nonlocal subtree, filled
        total = int(counts[begin:begin + width].sum())
        if total > most and width > 1:
            for child in range(1 << BRANCH_BITS):
                place(begin + child * (width >> BRANCH_BITS), width >> BRANCH_BITS)
            return
        if filled and filled + total > most:
            subtree, filled = subtree + 1, 0
        first[begin:begin + width] = subtree
        number[begin:begin + width] = -(-total // most) or 1
        subtree += number[begin] - 1
        filled += total
        if number[begin] > 1:
            subtree, filled = subtree + 1, 0

    place(0, len(counts))
    return first, number


def _packed(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their width: those of sorted numbers
    that hardly change take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


# Suffixes of one slice of documents in one subtree. A row without hashes has
# the slice's known repeats and its documents' text hashes.
LEAVES = "slice long, subtree int, ids binary, text_hashes binary, hashes binary, doc binary, place binary"
LEAVES_ARROW = pa.schema([("slice", pa.int64()), ("subtree", pa.int32()), *((c, pa.binary()) for c in (
    "ids", "text_hashes", "hashes", "doc", "place"))])


def _repeats(ids: np.ndarray, hashes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which suffixes have a window that starts earlier too: leaves below a node
    as deep as a window, but for the first of them."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    order = order[np.lexsort((place[order], ids[doc[order]], hashes[order]))]
    node = np.flatnonzero(np.r_[True, hashes[order[1:]] != hashes[order[:-1]]][:len(order)])
    lead = order[np.repeat(node, np.diff(np.r_[node, len(order)]))]
    return order[(ids[doc[order]] != ids[doc[lead]]) | (place[order] != place[lead])]


def repeated_places(docs: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Where documents repeat an earlier window: (``id``, ``text_hash``,
    ``places``), the last being first words as little-endian 32-bit numbers.
    A document that several slices hold has a row from each.

    The suffixes of all documents are dealt by their first words to subtrees of
    the suffix tree that fit in memory. Of a window that a slice of documents
    holds several times only the first is sent on, as the others are known
    repeats; so a passage in a large share of all documents fills no subtree. What
    the subtrees find goes back to the slices, which put it together by document.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    first, number = split_prefixes(count_prefixes(docs, text, window), SUBTREE_SUFFIXES)
    subtrees = int((first + number).max())

    def leaves(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        for batch in stream:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, text_hashes = part.column("id").to_numpy(), part.column("text_hash").to_numpy()
                found = Suffixes(raw_texts(part.column("text")), window)
                repeats = _repeats(ids, found.hash, found.doc, found.place)
                subtree = first[found.prefix] + (found.hash >> np.uint64(33)).astype(np.int64) % number[found.prefix]
                # Known repeats pass the subtrees by, in groups numbered below 0.
                subtree[repeats] = -1
                order = np.lexsort((found.hash, subtree))
                names, begin = np.unique(subtree[order], return_index=True)
                groups = dict(zip(names.tolist(), np.split(order, begin[1:]), strict=False))
                known = groups.pop(-1, order[:0])
                name = xxh64_intdigest(ids.tobytes() + text_hashes.tobytes()) >> 1
                base = {"slice": name, "ids": _packed(ids)}
                yield pa.RecordBatch.from_pylist([
                    base | {"subtree": -1 - name % subtrees, "text_hashes": _packed(text_hashes),
                            "doc": _packed(found.doc[known]), "place": _packed(found.place[known])},
                    *(base | {"subtree": subtree, "hashes": _packed(found.hash[mine]), "doc": _packed(found.doc[mine]),
                              "place": _packed(found.place[mine])} for subtree, mine in groups.items())],
                    schema=LEAVES_ARROW)

    def search(table: pa.Table) -> pa.Table:
        if table["subtree"][0].as_py() < 0:
            return table
        ids, doc, place, hashes = ([_unpacked(x, kind) for x in table[c].to_pylist()] for c, kind in (
            ("ids", np.int64), ("doc", np.int32), ("place", np.int32), ("hashes", np.uint64)))
        first_doc = np.cumsum([0, *map(len, ids)])[:-1]
        all_docs = np.concatenate([d + n for d, n in zip(doc, first_doc, strict=True)])
        repeats = np.sort(_repeats(np.concatenate(ids), np.concatenate(hashes), all_docs, np.concatenate(place)))
        begins = np.cumsum([0, *map(len, doc)])
        edges = np.searchsorted(repeats, begins)
        found = []
        for i, name in enumerate(table["slice"].to_pylist()):
            mine = repeats[edges[i]:edges[i + 1]] - begins[i]
            mine = mine[np.lexsort((place[i][mine], doc[i][mine]))]
            if len(mine):
                found.append({"slice": name, "doc": _packed(doc[i][mine]), "place": _packed(place[i][mine])})
        return pa.Table.from_pylist(found, schema=LEAVES_ARROW)

    def gather(table: pa.Table) -> pa.Table:
        """The repeats of a slice from all subtrees, by document."""
        head = next(r for r in table.select(["ids", "text_hashes"]).to_pylist() if r["text_hashes"])
        ids, text_hashes = _unpacked(head["ids"], np.int64), _unpacked(head["text_hashes"], np.int64)
        doc, place = (np.concatenate([_unpacked(x, np.int32) for x in table[c].to_pylist()]) for c in ("doc", "place"))
        order = np.argsort(doc, kind="stable")
        names, begin = np.unique(doc[order], return_index=True)
        parts = np.split(place[order], begin[1:]) if len(names) else []
        return pa.table({"id": pa.array(ids[names], pa.int64()), "text_hash": pa.array(text_hashes[names], pa.int64()),
                         "places": pa.array([p.astype("<i4").tobytes() for p in parts], pa.binary())})

    return (rows.mapInArrow(leaves, LEAVES).groupBy("subtree").applyInArrow(search, LEAVES)
            .groupBy("slice").applyInArrow(gather, "id long, text_hash long, places binary"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Append ``n_words``, ``n_removed`` and ``kept``, the text without repeats.

    A word is removed if it is in ``window`` consecutive words that also start
    earlier: in a document with a smaller key, or further up in the same one.
    What is left is joined by single spaces. Words end at ASCII white space.

    Null and empty texts have no words. Documents with a null key come last.
    Repeated rows are treated alike and are no repeats of each other. An empty
    table gives an empty result; input columns named like the added ones are
    replaced.
    """
    found = (repeated_places(docs, window, key, text)
             .groupBy("id", "text_hash").agg(F.collect_list("places").alias("__places"))
             .withColumnsRenamed({"id": "__found_id", "text_hash": "__found_hash"}))
    marked = docs.withColumns({"__id": F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)),
                               "__text_hash": F.xxhash64(text)})
    joined = (marked.join(
        found, (F.col("__id") == F.col("__found_id")) & (F.col("__text_hash") == F.col("__found_hash")), "left")
              .select(*docs.columns, "__places"))

    def compute(column: pa.Array, places: pa.Array) -> list:
        counts, removed, kept = [], [], []
        for content, starts in zip(raw_texts(column), places.to_pylist(), strict=True):
            words = content.split()
            gone = 0
            if starts:
                change = np.zeros(len(words) + 1, np.int32)
                at = np.frombuffer(b"".join(starts), "<i4")
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                stay = np.cumsum(change[:-1]) == 0
                gone = int((~stay).sum())
                words = [words[i] for i in np.flatnonzero(stay).tolist()]
            counts.append(len(words) + gone)
            removed.append(gone)
            kept.append(b" ".join(words).decode())
        return [counts, removed, kept]

    return append_columns(joined, text, "n_words long, n_removed long, kept string", compute, "__places").drop("__places")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier text, with a digest of
    what is left without them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

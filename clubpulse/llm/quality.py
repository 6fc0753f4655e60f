"""Keep documents that read like trusted text of their language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clubpulse.llm.batches import kept, raw_texts, slices
from clubpulse.session import checkpoint, scratch_path

# The model predicts each byte of a text from the five before it. An n-gram is
# a number with one byte for each of its bytes and, above them, the half of the
# trusted texts that it was counted in.
ORDER = 6
HALF_BIT = 8 * ORDER

# N-grams are dealt to shards by the three bytes before the last one. A shard then
# holds all that orders above this one need; this order and lower ones have at most
# 2^24 n-grams and go to every task.
LOW_ORDER = 3

# Text for which there is one shard of n-grams.
SHARD_BYTES = 32 << 20

# The most frequent n-grams, whose probabilities (12 bytes each) go to every
# task. The others are joined.
FREQUENT = 2_000_000

# Text that is turned into n-grams at a time; they take some 40 times its memory.
WORKED_BYTES = 1 << 20

# Text whose n-grams are looked up at a time; they take some 100 times its memory.
LOOKED_UP_BYTES = 1 << 18

# Distinct n-grams that a task collects before it passes them on.
COLLECTED = 1_000_000

# A language's share of trusted documents that may be rejected.
REJECTED_SHARE = 0.01

# Short texts are judged as if this many average bytes followed, since a few
# unusual ones say little.
PRIOR_BYTES = 150

# Up to this many ids of trusted documents or languages (16 bytes each) are sent
# to every executor. More are joined by a shuffle, which for the ids moves all
# texts once.
BROADCAST_KEYS = 5_000_000


class Order(NamedTuple):
    """N-grams of one length in rising order, their counts, and what smoothing
    takes from counts of 0, 1, 2 and more."""
    grams: np.ndarray
    counts: np.ndarray
    discounts: np.ndarray


def ngrams(texts: list[bytes], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some texts, one for each byte, and the length of each text."""
    before = b"\n" * (ORDER - 1)
    data = np.frombuffer(b"".join([x for t in texts for x in (before, t)]), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.zeros(max(0, len(data) - len(before)), np.int64)
    for i in range(ORDER):
        codes = codes << 8 | data[i:i + len(codes)]
    inside = np.ones(len(data), bool)
    starts = np.cumsum(sizes + len(before)) - sizes - len(before)
    inside[starts[:, None] + np.arange(len(before))] = False
    return codes[inside[len(before):]] | np.repeat(halves << HALF_BIT, sizes), sizes


def shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of n-grams, still with their half."""
    return grams & ((1 << 8 * order) - 1 | 1 << HALF_BIT)


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    context = shorter(grams >> 8, 3) | grams >> HALF_BIT << 24
    return (context * 0x9E3779B1 >> 8 & 0xFFFFFFF) % shards


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts, from how many n-grams have the counts 1 to 4."""
    ones, twos, threes, fours = np.maximum(count_of_counts, 1)
    y = ones / (ones + 2 * twos)
    return np.clip([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes],
                   [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def interpolate(order: Order, wanted: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each wanted n-gram after the others, given
    that after one byte less. What the discounts take from the n-grams of a
    context is spread by the lower order."""
    if not len(order.grams):
        return lower
    taken = order.discounts[np.minimum(order.counts, 3)]
    contexts, first = np.unique(order.grams >> 8, return_index=True)
    total, spread = np.add.reduceat(order.counts, first), np.add.reduceat(taken, first)
    at = np.minimum(np.searchsorted(contexts, wanted >> 8), len(contexts) - 1)
    own = np.minimum(np.searchsorted(order.grams, wanted), len(order.grams) - 1)
    left = np.where(order.grams[own] == wanted, order.counts[own] - taken[own], 0)
    return np.where(contexts[at] == wanted >> 8, (left + spread[at] * lower) / total[at], lower)


def log_probabilities(orders: list[Order], wanted: np.ndarray) -> np.ndarray:
    """Of each wanted n-gram, by orders from the lowest to the highest."""
    p = np.full(len(wanted), 1 / 256)
    for k, order in enumerate(orders, 1):
        p = interpolate(order, shorter(wanted, k), p)
    return np.log(p)


def lower_counts(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams one byte shorter, each with the number of different bytes before it."""
    return np.unique(shorter(grams, order), return_counts=True)


def _shard_orders(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    yield ORDER, grams, counts
    for order in range(ORDER - 1, LOW_ORDER - 1, -1):
        grams, counts = lower_counts(grams, order)
        yield order, grams, counts


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(counts[order], first)


def _packed(values: list[np.ndarray]) -> pa.Array:
    """A compressed value for each array."""
    codec = pa.Codec("zstd")
    return pa.array([codec.compress(v.tobytes(), asbytes=True) for v in values], pa.binary())


def _unpacked(value: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.py_buffer(value), compression="zstd").read(), kind)


def _packed_grams(grams: list[np.ndarray]) -> pa.Array:
    """N-grams in rising order, as differences: these take two bytes each, not eight."""
    return _packed([np.diff(g, prepend=0) for g in grams])


def _unpacked_grams(value: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(value))


def count_ngrams(texts: DataFrame, shards: int) -> DataFrame:
    """The n-grams of ``text`` and their counts, one row per shard: (shard,
    grams, counts) with both packed. ``text_hash`` decides the half."""

    def passed_on(grams, counts):
        found, n = _merged(grams, counts)
        shard = shard_of(found, shards)
        order = np.argsort(shard, kind="stable")
        present, first = np.unique(shard[order], return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(present, pa.int32()), _packed_grams(np.split(found[order], first[1:])), _packed(np.split(n[order], first[1:]))],
            names=["shard", "grams", "counts"])

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept.cache_clear()
        grams, counts = [], []
        for batch in stream:
            for part in slices(batch, "text", WORKED_BYTES):
                halves = part.column("text_hash").to_numpy() & 1
                found, n = np.unique(ngrams(raw_texts(part.column("text")), halves)[0], return_counts=True)
                grams.append(found)
                counts.append(n)
                if sum(map(len, grams)) > COLLECTED:
                    yield passed_on(grams, counts)
                    grams, counts = [], []
        if sum(map(len, grams)):
            yield passed_on(grams, counts)

    def merge(table: pa.Table) -> pa.Table:
        grams, counts = _merged(*zip(*_counted(table), strict=True))
        return pa.table({"shard": table["shard"][:1], "grams": _packed_grams([grams]), "counts": _packed([counts])})

    schema = "shard int, grams binary, counts binary"
    return texts.select("text", "text_hash").mapInArrow(count, schema).groupBy("shard").applyInArrow(merge, schema)


def _counted(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for g, n in zip(rows.column("grams"), rows.column("counts"), strict=True):
        yield _unpacked_grams(g.as_py()), _unpacked(n.as_py())


def _orders(low: list[Order], taken: dict[int, np.ndarray], grams: np.ndarray, counts: np.ndarray) -> list[Order]:
    """All orders from the lowest on, the higher ones from the n-grams of a shard."""
    high = [Order(g, n, taken[k]) for k, g, n in _shard_orders(grams, counts) if k > LOW_ORDER] if len(grams) else []
    return [*low, *high[::-1]]


class KnownGrams(NamedTuple):
    """Log-probabilities of n-grams in two tables, each with one place per n-gram."""
    grams: np.ndarray
    logs: np.ndarray

    @staticmethod
    def _place(grams: np.ndarray, table: int, bits: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[table])
        return (grams.view(np.uint64) * factor >> np.uint64(64 - bits)).astype(np.int64)

    @classmethod
    def of(cls, grams: np.ndarray, logs: np.ndarray) -> KnownGrams:
        """Tables of the given n-grams, the most frequent last. One that finds both
        its places taken by more frequent ones is left out."""
        bits = max(1, len(grams)).bit_length()
        known = cls(np.full((2, 1 << bits), -1, np.int64), np.zeros((2, 1 << bits), np.float32))
        for table in (0, 1):
            place = cls._place(grams, table, bits)
            known.grams[table, place], known.logs[table, place] = grams, logs
            left = known.grams[table, place] != grams
            grams, logs = grams[left], logs[left]
        return known

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities, 0 for unknown n-grams, and which those are."""
        bits = self.grams.shape[1].bit_length() - 1
        place = self._place(grams, 0, bits)
        logs, missing = self.logs[0, place], np.flatnonzero(self.grams[0, place] != grams)
        place = self._place(grams[missing], 1, bits)
        found = self.grams[1, place] == grams[missing]
        logs[missing] = np.where(found, self.logs[1, place], 0)
        return logs, missing[~found]


class TextModel:
    """A Kneser-Ney model of each half of the trusted texts. Its counts stay on
    the cluster, in shards; each object holds the lower orders, which every
    shard needs."""

    def __init__(self, trusted: DataFrame, shards: int):
        self.shards = shards
        self.counts = checkpoint(count_ngrams(trusted, shards))

        def survey(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in stream:
                for grams, counts in _counted(batch):
                    for order, g, n in _shard_orders(grams, counts):
                        if order > LOW_ORDER:
                            g, n = np.arange(1, 5), counts_of_counts(n)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(g), order), pa.int32()), pa.array(g), pa.array(n)], names=["n", "gram", "count"])
                    # How often grams of the highest order occur, by powers of two.
                    sizes = np.bincount(np.log2(counts).astype(int))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.zeros(len(sizes)), pa.int32()), pa.array(np.arange(len(sizes))), pa.array(sizes)],
                        names=["n", "gram", "count"])

        found = (self.counts.mapInArrow(survey, "n int, gram long, count long")
                 .groupBy("n", "gram").agg(F.sum("count").alias("count")).orderBy("n", "gram").toArrow())
        of, gram, count = (found[c].to_numpy() for c in ("n", "gram", "count"))
        self.discounts = {k: discounts(count[of == k]) for k in range(LOW_ORDER + 1, ORDER + 1) if (of == k).any()}
        self.low: list[Order] = []
        grams, counts = gram[of == LOW_ORDER], count[of == LOW_ORDER]
        for order in range(LOW_ORDER, 0, -1):
            self.low.insert(0, Order(grams, counts, discounts(counts_of_counts(counts))))
            grams, counts = lower_counts(grams, order - 1)
        at_least = np.cumsum(count[of == 0][::-1])[::-1]
        self.frequent_from = 1 << int((at_least > FREQUENT).sum())

    def frequent(self) -> KnownGrams:
        """The most frequent n-grams and their log-probabilities."""
        least, low, taken = self.frequent_from, self.low, self.discounts

        def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in stream:
                for grams, counts in _counted(batch):
                    often = counts >= least
                    logs = log_probabilities(_orders(low, taken, grams, counts), grams[often])
                    yield pa.RecordBatch.from_arrays([pa.array(grams[often]), pa.array(counts[often]), pa.array(logs, pa.float32())],
                                                     names=["gram", "count", "log"])

        found = self.counts.mapInArrow(run, "gram long, count long, log float").toArrow()
        order = np.argsort(found["count"].to_numpy(), kind="stable")
        return KnownGrams.of(found["gram"].to_numpy()[order], found["log"].to_numpy()[order])

    def answer(self, requests: DataFrame) -> DataFrame:
        """(block, part, logs) for the n-grams of each request (shard, block, part,
        grams), also for those that no trusted text has."""
        low, taken = self.low, self.discounts

        def run(asked: pa.Table, counted: pa.Table) -> pa.Table:
            wanted = [_unpacked_grams(x) for x in asked["grams"].to_pylist()]
            logs = []
            if wanted:
                grams, counts = next(_counted(counted), (np.zeros(0, np.int64),) * 2)
                found = log_probabilities(_orders(low, taken, grams, counts), np.concatenate(wanted)).astype(np.float32)
                logs = np.split(found, np.cumsum([len(w) for w in wanted])[:-1])
            return pa.table({"block": asked["block"], "part": asked["part"], "logs": _packed(logs)})

        return requests.groupBy("shard").cogroup(self.counts.groupBy("shard")).applyInArrow(
            run, "block long, part int, logs binary")


def look_up_texts(stream: Iterator[pa.RecordBatch], known: KnownGrams, shards: int, number: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, numbered from ``number`` on, with the sums of known
    log-probabilities and the other n-grams, to be asked for by shard."""

    def block(number, hashes, sizes, logs, missed, rare):
        found, where = np.unique(np.concatenate(rare), return_inverse=True)
        shard = shard_of(found, shards)
        order = np.argsort(shard, kind="stable")
        place = np.empty(len(found), np.int32)
        place[order] = np.arange(len(found))
        present, first = np.unique(shard[order], return_index=True)
        grams = _packed_grams(np.split(found[order], first[1:])).to_pylist() if len(found) else []
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *(_packed([np.concatenate(x)]) for x in (hashes, sizes, logs, missed)), _packed([place[where]]),
             pa.array([[{"shard": int(s), "grams": g} for s, g in zip(present, grams, strict=True)]],
                      pa.list_(pa.struct([("shard", pa.int32()), ("grams", pa.binary())])))],
            names=["block", "hashes", "sizes", "logs", "missed", "places", "asked"])

    kept.cache_clear()
    held = [[] for _ in range(5)]
    for batch in stream:
        for part in slices(batch, "text", LOOKED_UP_BYTES):
            hashes = part.column("text_hash").to_numpy().copy()  # a view would hold on to the whole batch
            grams, sizes = ngrams(raw_texts(part.column("text")), 1 - (hashes & 1))
            logs, missing = known.look_up(grams)
            owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            sums = np.bincount(owners, logs, len(sizes))
            for column, values in zip(held, (hashes, sizes, sums, np.bincount(owners[missing], minlength=len(sizes)), grams[missing]), strict=True):
                column.append(values)
            if sum(map(len, held[-1])) > COLLECTED:
                yield block(number, *held)
                number, held = number + 1, [[] for _ in range(5)]
    if held[0]:
        yield block(number, *held)


def score_texts(texts: DataFrame, model: TextModel) -> DataFrame:
    """(text_hash, bytes, log): the length of each distinct text and its
    log-probability under the model of the half that it is not in.

    Frequent n-grams are looked up on the spot. Tasks gather the others in blocks
    and ask the shards for each once a block, so an n-gram that very many
    documents share is no burden on its shard.
    """
    known, shards = texts.sparkSession.sparkContext.broadcast(model.frequent()), model.shards

    def ask(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return look_up_texts(stream, known.value, shards, TaskContext.get().partitionId() << 32)

    def total(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for row in batch.to_pylist():
                hashes, sizes, sums = _unpacked(row["hashes"]), _unpacked(row["sizes"]), _unpacked(row["logs"], np.float64)
                if row["answers"]:
                    rare = np.concatenate([_unpacked(a["logs"], np.float32) for a in row["answers"]])
                    owners = np.repeat(np.arange(len(sums)), _unpacked(row["missed"]))
                    sums = sums + np.bincount(owners, rare[_unpacked(row["places"], np.int32)], len(sums))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(sizes), pa.array(sums)], names=["text_hash", "bytes", "log"])

    blocks = checkpoint(texts.select("text", "text_hash").mapInArrow(
        ask, "block long, hashes binary, sizes binary, logs binary, missed binary, places binary, asked array<struct<shard int, grams binary>>"))
    requests = blocks.select("block", F.posexplode("asked").alias("part", "r")).select("r.shard", "block", "part", "r.grams")
    answers = model.answer(requests).groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "logs"))).alias("answers"))
    return (blocks.drop("asked").join(answers, "block", "left").mapInArrow(total, "text_hash long, bytes long, log double")
            .groupBy("text_hash").agg(F.first("bytes").alias("bytes"), F.first("log").alias("log")))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """Append ``perplexity``, ``highest`` and ``accepted`` to each document.

    Two n-gram models are trained on all trusted documents, those labelled with
    quality 1, each on half of them, and every document is scored by the model
    that has not seen its text. It is accepted if its perplexity per byte is at
    most ``highest``, the quantile that all but 1% of the trusted documents of its
    language keep. A language with fewer than 100 of them has no such quantile
    and is held against that of all trusted documents, and so are documents
    without a language.

    Null and empty texts have no perplexity and are not accepted. Without any
    trusted text every other document is accepted. Repeated labels count once,
    repeated documents are judged alike, an empty table gives an empty result and
    input columns named like the added ones are replaced.
    """
    spark = docs.sparkSession
    trusted_keys = labels.where("quality = 1").select(F.col(key).alias("key")).distinct()
    if isinstance(trusted_keys.schema["key"].dataType, IntegralType) and trusted_keys.count() <= BROADCAST_KEYS:
        trusted_keys = F.broadcast(trusted_keys)
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                       F.xxhash64(text).alias("text_hash")).where("text != ''")
    trusted = slim.join(trusted_keys, "key", "left_semi")
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = TextModel(trusted, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES)))
    path = scratch_path(spark, "text-scores")
    score_texts(slim, model).write.parquet(path)
    scores = spark.read.parquet(path)

    held = trusted.select("text_hash", "lang").join(scores, "text_hash")
    mean = held.agg(F.sum("log") / F.sum("bytes")).first()[0] or 0.0
    perplexity = F.exp(-(F.col("log") + PRIOR_BYTES * mean) / (F.col("bytes") + PRIOR_BYTES))
    quantile = F.percentile_approx(perplexity, 1 - REJECTED_SHARE, 10000)
    highest = held.agg(quantile).first()[0]
    by_language = checkpoint(held.groupBy("lang").agg(quantile.alias("own"), F.count("*").alias("n"))
                   .where(F.col("lang").isNotNull() & (F.col("n") * REJECTED_SHARE >= 1)).drop("n"))
    if by_language.count() <= BROADCAST_KEYS:
        by_language = F.broadcast(by_language)
    path = scratch_path(spark, "text-verdicts")
    (slim.select("text_hash", "lang").distinct().join(scores, "text_hash").join(by_language, "lang", "left")
     .select(F.col("text_hash").alias("__hash"), F.col("lang").alias("__lang"), perplexity.alias("perplexity"),
             F.coalesce("own", F.lit(highest).cast("double")).alias("highest")).write.parquet(path))
    verdicts = spark.read.parquet(path)
    # With the hash in a column, the texts move only if the caller wants them.
    kept = docs.drop("perplexity", "highest", "accepted").withColumn("__text_hash", F.xxhash64(text))
    return (kept.join(verdicts, (F.col("__text_hash") == F.col("__hash")) & kept[lang].eqNullSafe(F.col("__lang")), "left")
            .drop("__text_hash", "__hash", "__lang")
            .withColumn("accepted", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("highest"), F.lit(True))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether
    it is good enough to train on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(docs, labels).drop("text")

"""Mine hard negatives: for a stated set of anchors, rows of other labels that
score nearly as high as the anchor's best rows of its own label.

Scores are inner products. Rows lie in blocks, sorted by the angle to the nearest
of a few reference directions, and each cell of a block stores the range of its
rows' angles to all directions. By the triangle inequality these ranges and an
anchor's own angles bound the cosine between them, and with the norms the score.
Only cells whose bounds reach into the wanted window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubpulse.llm.vectors import finite_vector, usual_length
from clubpulse.session import checkpoint

DIRECTIONS = 16        # reference directions, taken from the rows
BLOCK_ROWS = 2048
CELL_ROWS = 128
ANCHOR_ROWS = 1024     # anchors that are compared with a block at once
TASK_ROWS = 8192       # rows that a task compares with a group of anchors, at least
PENDING = 1 << 20      # hits kept before the best are chosen

# Score bounds widen by this share of the norms: an arc cosine near 0 or π is
# exact to half the digits only.
ROUNDING = 1e-7

BLOCK = "ids binary, labels binary, vectors binary, nearest binary, farthest binary, norms binary"


def _angles(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms of vectors and their angles to unit directions."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _blocks(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """All rows in blocks of similar vectors."""
    size = directions.shape[1]

    def place(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            angles = _angles(_matrix(batch.column("vector"), size), directions)[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))],
                names=[*batch.schema.names, "near", "angle"])

    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(i, BLOCK_ROWS)
                vectors = _matrix(part.column("vector"), size)
                norms, angles = _angles(vectors, directions)
                cells = np.arange(0, len(vectors), CELL_ROWS)
                made = [part.column("id").to_numpy(), part.column("label").to_numpy(), vectors,
                        np.minimum.reduceat(angles, cells), np.maximum.reduceat(angles, cells),
                        np.stack([np.minimum.reduceat(norms, cells), np.maximum.reduceat(norms, cells)])]
                yield pa.RecordBatch.from_arrays([pa.array([m.tobytes()], pa.binary()) for m in made],
                                                 names=["ids", "labels", "vectors", "nearest", "farthest", "norms"])

    placed = rows.mapInArrow(place, "id long, label long, vector array<double>, near long, angle double")
    # The id parts copies of one vector, however many there are.
    return checkpoint(placed.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id")
                      .mapInArrow(pack, BLOCK))


class _Search:
    """The best ``keep`` rows for each slot of a block of anchors. A slot belongs
    to an anchor and wants scores from ``low`` to ``high``."""

    def __init__(self, anchors: dict, directions: np.ndarray, same_label: bool, keep: int):
        self.ids, self.labels = np.array(anchors["ids"]), np.array(anchors["labels"])
        self.vectors = np.array(anchors["vectors"]).reshape(len(self.ids), -1)
        self.names, self.low, self.high = (np.array([s[k] for slots in anchors["slots"] for s in slots])
                                           for k in ("name", "low", "high"))
        self.owners = np.repeat(np.arange(len(self.ids)), [len(slots) for slots in anchors["slots"]])
        self.norms, self.angles = _angles(self.vectors, directions)
        self.same_label, self.keep = same_label, keep
        # The last row that a full slot keeps; others must come before it.
        self.last_score, self.last_id = self.low.copy(), np.full(len(self.low), np.iinfo(np.int64).max)
        self.found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        self.pending, self.waiting = [], 0

    def _bounds(self, nearest: np.ndarray, farthest: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score of each anchor with each cell."""
        own = self.angles[:, None]
        apart = np.maximum(own - farthest, nearest - own).max(axis=2).clip(0, np.pi)
        within = np.minimum(own + farthest, 2 * np.pi - own - nearest).min(axis=2).clip(0, np.pi)
        (small, large), scale = norms, self.norms[:, None]
        best, worst, slack = np.cos(apart), np.cos(within), ROUNDING * scale * large + 1
        return (scale * np.where(worst > 0, small, large) * worst - slack,
                scale * np.where(best > 0, large, small) * best + slack)

    def add(self, block: dict) -> None:
        """Compare a block of rows with the anchors."""
        ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
        vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1)
        nearest, farthest = (np.frombuffer(block[k]).reshape(-1, self.angles.shape[1]) for k in ("nearest", "farthest"))
        least, most = self._bounds(nearest, farthest, np.frombuffer(block["norms"]).reshape(2, -1))
        for cell in range(len(nearest)):
            slots = np.flatnonzero((most[self.owners, cell] >= self.last_score) & (least[self.owners, cell] <= self.high))
            if not len(slots):
                continue
            anchors, place = np.unique(self.owners[slots], return_inverse=True)
            rows = slice(cell * CELL_ROWS, (cell + 1) * CELL_ROWS)
            fits = (self.labels[anchors, None] == labels[rows]) == self.same_label
            fits &= self.ids[anchors, None] != ids[rows]
            scores = np.where(fits, self.vectors[anchors] @ vectors[rows].T, np.nan)[place]
            last = self.last_score[slots, None]
            hit = (scores > last) | ((scores == last) & (ids[rows] < self.last_id[slots, None]))
            hit &= scores <= self.high[slots, None]
            i, j = np.nonzero(hit)
            self.pending.append((slots[i], scores[i, j], ids[rows][j]))
            self.waiting += len(i)
            if self.waiting > PENDING:
                self._choose()
        self._choose()

    def _choose(self) -> None:
        """Keep the best of each slot: highest scores first, then smallest ids."""
        slots, scores, ids = map(np.concatenate, zip(self.found, *self.pending, strict=True))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        first = np.searchsorted(slots, slots)
        rank = np.arange(len(slots)) - first
        full = rank == self.keep - 1
        self.last_score[slots[full]], self.last_id[slots[full]] = scores[full], ids[full]
        self.found = [x[rank < self.keep] for x in (slots, scores, ids)]
        self.pending, self.waiting = [], 0

    def result(self) -> pa.RecordBatch:
        slots, scores, ids = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ids[self.owners[slots]], self.names[slots], ids, scores.astype(np.int64))],
            names=["anchor_id", "name", "id", "score"])


def _best(blocks: DataFrame, total: int, anchors: DataFrame, count: int, directions: np.ndarray,
          same_label: bool, keep: int) -> DataFrame:
    """For each slot of the anchors the best ``keep`` rows, as (anchor_id, name,
    id, score, rank).

    Every block of rows visits every group of anchors. A task reads one group
    and then the blocks one by one, so it holds no more than the best rows; a
    group's blocks are dealt to several tasks where there are few groups."""
    spark = blocks.sparkSession
    groups = -(-count // ANCHOR_ROWS)
    # More tasks than these would mostly find what others find better.
    parts = min(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // groups), -(-total // TASK_ROWS))
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part_of")).agg(
        F.collect_list(F.struct("id", "label", "vector", "slots")).alias("a")).select(
            "part_of", F.struct(F.col("a.id").alias("ids"), F.col("a.label").alias("labels"),
                                F.flatten("a.vector").alias("vectors"), F.col("a.slots").alias("slots")).alias("anchors"))
    leaders = packed.select("part_of", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "anchors",
                            F.lit(None).cast(f"struct<{BLOCK.replace(' ', ':').replace(',:', ',')}>").alias("block"))
    visits = blocks.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part_of"),
        F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"),
        F.lit(None).cast(packed.schema["anchors"].dataType).alias("anchors"), F.struct(*blocks.columns).alias("block"))

    def search(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = None
        for batch in stream:
            for k in range(batch.num_rows):
                leader = batch.column("anchors")[k].as_py()
                if leader is None:
                    task.add(batch.column("block")[k].as_py())
                    continue
                if task:
                    yield task.result()
                task = _Search(leader, directions, same_label, keep)
        if task:
            yield task.result()

    found = (leaders.union(visits).repartition(groups * parts, "part_of", "part")
             .sortWithinPartitions("part_of", "part", F.col("anchors").isNull())
             .mapInArrow(search, "anchor_id long, name long, id long, score long"))
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "vector",
                        label: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels that score between the two
    percentages of the positive's score.

    Vectors hold whole numbers, keys and labels are whole numbers too. Scores are
    exact below 2^53. Higher scores come first, then smaller keys; where fewer
    rows fit, all are returned.

    Rows with a null key or label, or whose vector is null, empty, holds null or
    non-finite entries or has another length than most, take no part. An anchor
    listed twice is searched once and never meets its own key; other repeated
    rows count each time. Empty tables give an empty result and other columns are
    ignored.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite_vector("vector"))
    usual = usual_length(usable, "vector")
    if usual is None:
        return spark.createDataFrame([], MINED)
    usable = usable.where(F.size("vector") == usual[0])
    # Any directions give right results; those of rows suit how rows lie.
    directions = np.array([r.vector for r in usable.select("vector").orderBy(F.xxhash64("id")).limit(DIRECTIONS).collect()])
    directions = directions / np.maximum(np.linalg.norm(directions, axis=1), 1e-300)[:, None]
    blocks = _blocks(usable.drop("is_anchor"), directions)
    anchors = checkpoint(usable.where("is_anchor").drop("is_anchor").dropDuplicates(["id"]))
    count = anchors.count()
    if not count:
        return spark.createDataFrame([], MINED)

    def slot(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(slot(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    best = checkpoint(_best(blocks, usual[1], anchors.withColumn("slots", everything), count, directions, True,
                            positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score") * p / 100 for p in window)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(slot(F.col("positive_id"), F.ceil(low), F.floor(high))).alias("slots"))
    found = _best(blocks, usual[1], anchors.join(windows, "id"), count, directions, False, negatives)
    return found.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Entries become whole 256ths,
    and every seventh row has its label moved on by one."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    rows = table.where(finite_vector("embedding")).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)

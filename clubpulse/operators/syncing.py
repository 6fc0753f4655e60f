"""What changed between two loads of tables that the service overwrites in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The tables whose statuses and marks are overwritten, and what their rows
# belong together by.
SYNCED_KEYS = {
    "checkins": ("checkin_id",),
    "club_events": ("event_id",),
    "event_attendance": ("event_id", "person_id"),
}


def _content_parts(columns: list[str]) -> list[Column]:
    """Four 32-bit numbers, as longs, from two hashes of a whole row. Hashes skip
    NULL, so where a row has NULLs is hashed too."""
    content = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *content) for seed in (1, 2)]
    return [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]


def compare_loads(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(``*keys``, ``change``) for each key whose rows differ between two loads:
    'new', 'changed' or 'gone'.

    All columns count, and NULL equals only NULL. Repeated rows of a key are
    compared as a whole, in any order, by their number and by sums of hashes of
    128 bits in all. Only those sums are shuffled, summed up before, so neither
    long notes nor a key with very many rows weigh on a task.
    """
    def side(load: DataFrame, sign: int) -> DataFrame:
        parts = _content_parts(old.columns)
        return load.select(*keys, F.lit(sign).alias("_sign"), *[(sign * p).alias(f"_h{i}") for i, p in enumerate(parts)])

    sums = [F.sum(f"_h{i}").alias(f"_h{i}") for i in range(4)]
    compared = side(old, -1).unionByName(side(new, 1)).groupBy(*keys).agg(
        F.count_if(F.col("_sign") < 0).alias("_old"), F.count_if(F.col("_sign") > 0).alias("_new"), *sums)
    differs = F.col("_old") != F.col("_new")
    for i in range(4):
        differs |= F.col(f"_h{i}") != 0
    change = F.when(F.col("_old") == 0, "new").when(F.col("_new") == 0, "gone").when(differs, "changed")
    return compared.select(*keys, change.alias("change")).where("change IS NOT NULL")


def earlier_versions(old: DataFrame, changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of the old load that were changed or are gone, with ``change``."""
    same = None
    for k in keys:
        equal = old[k].eqNullSafe(changes[k])
        same = equal if same is None else same & equal
    return old.join(changes, same).where("change != 'new'").select(*[old[c] for c in old.columns], "change")

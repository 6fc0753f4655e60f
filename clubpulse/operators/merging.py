"""Merge people who are registered more than once into one record each."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.operators.identity import IDENTITY_CLUSTERS_SQL, identity_clusters
from clubpulse.session import checkpoint
from clubpulse.sources.tables import ClubTables

# Tables whose rows follow a merged person unchanged, repeated ones too.
FOLLOWING = ("memberships", "membership_changes", "checkins", "event_attendance")


class Merge(NamedTuple):
    """One row per merged person, which ``person_id`` became which
    ``merged_into``, and the six tables with the removed ids replaced."""
    report: DataFrame
    replaced: DataFrame
    tables: dict[str, DataFrame]


def merge_people(t: ClubTables, duplicates: DataFrame | None = None) -> Merge:
    """Keep one record of each group of duplicates, the one with the lowest id.

    ``duplicates`` has a row (person_id, cluster_id) for each record that belongs
    to a group; by default people are duplicates if they share identifiers,
    directly or through others. Where the kept record has no value, it takes that
    of the next record with one. Rows of other tables name the kept person
    instead; a club keeps one registration per person, the one of the lowest
    former id. Merging the result again finds nothing.
    """
    groups = identity_clusters(t) if duplicates is None else duplicates
    kept = groups.groupBy("cluster_id").agg(F.min("person_id").alias("merged_into"))
    members = checkpoint(groups.join(kept, "cluster_id").select("person_id", "merged_into"))
    replaced = members.where("person_id != merged_into")

    details = [c for c in t.people.columns if c != "person_id"]
    merged = (t.people.join(members, "person_id").groupBy(F.col("merged_into").alias("person_id"))
              .agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("person_id"))).alias(c) for c in details],
                   (F.count("*") - 1).alias("merged")))
    merged = checkpoint(merged)
    tables = {"people": t.people.join(members, "person_id", "left_anti").unionByName(merged.drop("merged"))}

    moved = []
    for name in FOLLOWING:
        table = t.table(name)
        tables[name] = table.join(replaced, "person_id", "left").withColumn(
            "person_id", F.coalesce("merged_into", "person_id")).select(*table.columns)
        moved.append(table.select("person_id").join(replaced, "person_id").groupBy("merged_into").agg(F.count("*").alias("n")))
    registered = (t.club_members.join(replaced, "person_id", "left")
                  .groupBy("club_id", F.coalesce("merged_into", "person_id").alias("now"))
                  .agg(F.min_by(F.struct("user_type"), "person_id").alias("first")))
    tables["club_members"] = registered.select("club_id", F.col("now").alias("person_id"), "first.user_type")

    total = reduce(DataFrame.unionByName, moved).groupBy(F.col("merged_into").alias("person_id")).agg(F.sum("n").alias("moved"))
    clubs = tables["club_members"].groupBy("person_id").agg(F.count("*").alias("clubs"))
    zero = F.lit(0).cast("long")
    report = merged.join(total, "person_id", "left").join(clubs, "person_id", "left").select(
        "person_id", "merged", "nickname", "email", "phone", "birth_date", "status",
        F.coalesce("moved", zero).alias("moved"), F.coalesce("clubs", zero).alias("clubs"))
    return Merge(report, replaced, tables)


_FIRST = ", ".join(f"arg_min(p.{c}, p.person_id) FILTER (WHERE p.{c} IS NOT NULL) AS {c}"
                   for c in ("nickname", "email", "phone", "birth_date", "status"))
MERGED_PEOPLE_SQL = f"""
WITH g AS ({IDENTITY_CLUSTERS_SQL}),
m AS (
  SELECT g.cluster_id, count(*) AS n
  FROM ({" UNION ALL ".join(f"SELECT person_id FROM {name}" for name in FOLLOWING)}) r
  JOIN g ON g.person_id = r.person_id AND g.person_id <> g.cluster_id GROUP BY ALL
), c AS (
  SELECT g.cluster_id, count(DISTINCT r.club_id) AS n FROM club_members r JOIN g ON g.person_id = r.person_id GROUP BY ALL
)
SELECT g.cluster_id AS person_id, count(*) - 1 AS merged, {_FIRST},
       coalesce(any_value(m.n), 0) AS moved, coalesce(any_value(c.n), 0) AS clubs
FROM g JOIN people p ON p.person_id = g.person_id
LEFT JOIN m ON m.cluster_id = g.cluster_id LEFT JOIN c ON c.cluster_id = g.cluster_id GROUP BY g.cluster_id
"""

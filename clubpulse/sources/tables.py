"""Access to the club tables as DataFrames.

The raw layout keeps three catalogs in ``codes`` and four kinds of link in
``bridges``; the properties below expose each as its own relation so the
operators read like the data model (disciplines, roles, activities,
club_disciplines, discipline_divisions, club_activities).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (``<dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class ClubTables:
    """The club tables of one folder, or of given DataFrames."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 tables_dir: str | None = None):
        self.spark = spark
        self._frames = dict(frames or {})
        self.tables_dir = tables_dir

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "ClubTables":
        return cls(spark, tables_dir=tables_dir)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "ClubTables":
        return cls(spark, frames=frames)

    def with_table(self, name: str, df: DataFrame) -> "ClubTables":
        """A copy where one table is replaced, e.g. by the output of a change
        job; the other tables are still read lazily from the same place."""
        return ClubTables(self.spark, frames={**self._frames, name: df},
                          tables_dir=self.tables_dir)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.tables_dir is None:
                raise KeyError(f"table {name} not given")
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    # Raw tables.
    codes = property(lambda self: self.table("codes"))
    clubs = property(lambda self: self.table("clubs"))
    divisions = property(lambda self: self.table("divisions"))
    bridges = property(lambda self: self.table("bridges"))
    people = property(lambda self: self.table("people"))
    memberships = property(lambda self: self.table("memberships"))
    club_members = property(lambda self: self.table("club_members"))
    checkins = property(lambda self: self.table("checkins"))
    club_events = property(lambda self: self.table("club_events"))
    event_divisions = property(lambda self: self.table("event_divisions"))
    event_attendance = property(lambda self: self.table("event_attendance"))
    api_requests = property(lambda self: self.table("api_requests"))

    # Catalogs held in ``codes``. Joins against them need no hint: Spark
    # broadcasts the table after measuring it.
    def _codes_of(self, code_type: str) -> DataFrame:
        return self.codes.filter(F.col("code_type") == code_type)

    @cached_property
    def disciplines(self) -> DataFrame:
        return self._codes_of("discipline").select(
            F.col("code_id").alias("discipline_id"), F.col("name"))

    @cached_property
    def roles(self) -> DataFrame:
        return self._codes_of("role").select(F.col("code_id").alias("role_id"), F.col("name"))

    @cached_property
    def activities(self) -> DataFrame:
        return self._codes_of("activity").select(
            F.col("code_id").alias("activity_id"), F.col("name"), F.col("status"))

    # Links held in ``bridges``.
    def _links(self, link_type: str, from_col: str, to_col: str) -> DataFrame:
        return self.bridges.filter(F.col("link_type") == link_type).select(
            F.col("from_id").alias(from_col), F.col("to_id").alias(to_col), F.col("status"))

    @cached_property
    def club_disciplines(self) -> DataFrame:
        return self._links("club_discipline", "club_id", "discipline_id")

    @cached_property
    def discipline_divisions(self) -> DataFrame:
        return self._links("discipline_division", "discipline_id", "division_id")

    @cached_property
    def club_activities(self) -> DataFrame:
        return self._links("club_activity", "club_id", "activity_id")

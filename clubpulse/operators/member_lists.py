"""Match clubs' member lists with the people who are registered already."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.expressions import fold_trimmed
from clubpulse.functions.ids import next_id_base, sequential_ids
from clubpulse.operators.identity import identifier_values
from clubpulse.session import checkpoint
from clubpulse.sources.tables import ClubTables

# Status of people and memberships that a list adds.
NEW_PERSON_STATUS = 1
NEW_MEMBERSHIP_STATUS = "A"


class MemberImport(NamedTuple):
    """The outcome of each line, the lines that staff must decide on, and the
    people, memberships and club registrations with the list's members added."""
    outcomes: DataFrame
    set_aside: DataFrame
    tables: dict[str, DataFrame]


def match_members(t: ClubTables, lines: DataFrame, listed: DataFrame) -> MemberImport:
    """Find who of a member list is registered, add the others, and enter
    everyone in their divisions.

    ``lines`` has (line, name, email, phone) with distinct numbers, ``listed`` a
    row (line, division_id, role_id) for each membership that a line asks for.
    Texts are compared without case, accents and outer spaces; NULL and empty
    ones match nothing.

    - 'known': a person with the line's email or phone as username, email or
      phone also has its name; the lowest such id counts.
    - 'new': the line has an email or phone that neither a registered person nor
      another line has. New people log in with it, and get the next free ids in
      the order of the lines.
    - 'check': anything else, such as a family's shared phone under another name.
      Nothing is added for such a line.

    ``joined`` counts the listed memberships that the person did not hold before,
    whatever their status. They are added once, also if several lines ask for
    them, and so are registrations at the clubs of their divisions.

    People are reduced to one row per contact and name before lines meet them, so
    a contact that very many people and lines share makes no pairs.
    """
    contacts = identifier_values(lines.withColumnRenamed("line", "person_id"), columns=("email", "phone")).select(
        "value", F.col("person_id").alias("line")).distinct()
    held = identifier_values(t.people).select("value", "person_id")
    named = (held.join(t.people.select("person_id", fold_trimmed("name").alias("_name")), "person_id")
             .where("_name != ''").groupBy("value", "_name").agg(F.min("person_id").alias("match")))
    usage = contacts.groupBy("value").agg(F.count("*").alias("lines"))
    taken = held.select("value").distinct().withColumn("taken", F.lit(True))
    judged = (contacts.join(lines.select("line", fold_trimmed("name").alias("_name")), "line")
              .join(named, ["value", "_name"], "left").join(usage, "value").join(taken, "value", "left")
              .groupBy("line").agg(F.min("match").alias("match"),
                                   F.bool_and((F.col("lines") == 1) & F.col("taken").isNull()).alias("free")))
    outcome = F.when(F.col("match").isNotNull(), "known").when(F.col("free"), "new").otherwise("check")
    decided = checkpoint(lines.join(judged, "line", "left").withColumn("outcome", outcome))

    numbered = checkpoint(sequential_ids(decided.where("outcome = 'new'"), "line", next_id_base(t.people, "person_id"), "person_id"))
    contact = F.coalesce(*[F.when(F.trim(c) != "", F.trim(c)) for c in ("email", "phone")])
    added = {"person_id": F.col("person_id"), "name": F.col("name"), "username": contact, "email": F.col("email"),
             "phone": F.col("phone"), "status": F.lit(NEW_PERSON_STATUS)}
    people = numbered.select(*[added.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in t.people.schema])

    persons = (decided.where("outcome = 'known'").select("line", F.col("match").alias("person_id"))
               .unionByName(numbered.select("line", "person_id")))
    key = ["person_id", "division_id", "role_id"]
    joins = checkpoint(listed.select("line", "division_id", "role_id").distinct().join(persons, "line")
                       .join(t.memberships.select(*key), key, "left_anti"))
    memberships = joins.select(*key).distinct().withColumn("status", F.lit(NEW_MEMBERSHIP_STATUS))
    clubs = (memberships.join(t.divisions.select("division_id", "club_id"), "division_id").select("club_id", "person_id").distinct()
             .join(t.club_members, ["club_id", "person_id"], "left_anti").withColumn("user_type", F.lit(None).cast("string")))

    joined = joins.groupBy("line").agg(F.count("*").alias("joined"))
    outcomes = decided.select("line", "outcome").join(persons, "line", "left").join(joined, "line", "left").select(
        "line", "outcome", "person_id", F.coalesce("joined", F.lit(0)).cast("long").alias("joined"))
    return MemberImport(outcomes, decided.where("outcome = 'check'").select(*lines.columns), {
        "people": t.people.unionByName(people), "memberships": t.memberships.unionByName(memberships),
        "club_members": t.club_members.unionByName(clubs)})

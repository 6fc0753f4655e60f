"""Reading the club service's own database over JDBC.

The service keeps the same data in a relational database with Spanish table
and column names. ``read_service_table`` reads one table in parallel
(partitioned on a numeric key when bounds are given) and renames it to the
model used here, so a JDBC read can stand in for the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubpulse.sources.schemas import SCHEMAS

# Service table -> (our table, [(service column, our column), ...]); the
# password column of the people table is never read.
SERVICE_TABLES = {
    "personas": ("people", [
        ("codpersona", "person_id"), ("nombre", "name"), ("apodo", "nickname"),
        ("usuario", "username"), ("email", "email"), ("telefono", "phone"),
        ("fecha_nacimiento", "birth_date"), ("color", "color"), ("fotoperfil", "photo"),
        ("tipo_usuario", "user_type"), ("estado", "status")]),
    "clubes": ("clubs", [("codclub", "club_id"), ("descripcion", "name"), ("estado", "status")]),
    "divisiones": ("divisions", [
        ("coddivision", "division_id"), ("descripcion", "name"), ("codclub", "club_id"),
        ("coddisciplina", "discipline_id"), ("estado", "status")]),
    "clubes_personas": ("club_members", [
        ("codclub", "club_id"), ("codpersona", "person_id"), ("tipo_usuario", "user_type")]),
    "personas_divisiones": ("memberships", [
        ("codpersona", "person_id"), ("coddivision", "division_id"), ("codrol", "role_id"),
        ("estado", "status")]),
    "actividades_asistencia": ("checkins", [
        ("codasistencia", "checkin_id"), ("codactividad", "activity_id"), ("codclub", "club_id"),
        ("codpersona", "person_id"), ("fecha", "ts"), ("observacion", "note"),
        ("estado", "status")]),
    "eventos": ("club_events", [
        ("codevento", "event_id"), ("fecha", "ts"), ("tipo", "kind"), ("sub_tipo", "subkind"),
        ("observacion", "note"), ("estado", "status")]),
    "det_evento_division": ("event_divisions", [
        ("codevento", "event_id"), ("coddivision", "division_id")]),
    "det_evento": ("event_attendance", [
        ("codevento", "event_id"), ("codpersona", "person_id"), ("asistencia", "mark")]),
    "disciplinas": ("codes", [("coddisciplina", "code_id"), ("descripcion", "name")]),
    "roles": ("codes", [("codrol", "code_id"), ("descripcion", "name")]),
    "actividades": ("codes", [("codactividad", "code_id"), ("descripcion", "name"), ("estado", "status")]),
    "clubes_disciplinas": ("bridges", [("codclub", "from_id"), ("coddisciplina", "to_id")]),
    "disciplinas_divisiones": ("bridges", [("coddisciplina", "from_id"), ("coddivision", "to_id")]),
    "actividades_clubes": ("bridges", [
        ("codclub", "from_id"), ("codactividad", "to_id"), ("estado", "status")]),
}

# Catalogs and links are separate tables there and share one table here, where
# a column tells them apart.
SERVICE_KINDS = {
    "disciplinas": ("code_type", "discipline"), "roles": ("code_type", "role"),
    "actividades": ("code_type", "activity"),
    "clubes_disciplinas": ("link_type", "club_discipline"),
    "disciplinas_divisiones": ("link_type", "discipline_division"),
    "actividades_clubes": ("link_type", "club_activity"),
}


def rename_service_table(df: DataFrame, service_table: str) -> DataFrame:
    """A service table in our table's schema; columns it lacks are NULL."""
    ours, columns = SERVICE_TABLES[service_table]
    values = {dst: F.col(src) for src, dst in columns}
    if service_table in SERVICE_KINDS:
        column, kind = SERVICE_KINDS[service_table]
        values[column] = F.lit(kind)
    return df.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[ours].fields])


def read_service_table(spark: SparkSession, url: str, service_table: str,
                       properties: dict | None = None, partition_column: str | None = None,
                       lower_bound: int | None = None, upper_bound: int | None = None,
                       num_partitions: int | None = None) -> DataFrame:
    """Read one service table over JDBC, split on ``partition_column`` into
    ``num_partitions`` parallel range queries when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", service_table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return rename_service_table(reader.load(), service_table)

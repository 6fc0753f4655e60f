"""Identity: resolving login identifiers to people, ambiguous identifiers,
and clusters of person records that share identifiers.

Identifier matching is a record-linkage equi-join on folded values: the
three identifier columns are unpivoted into (value, person) rows, so the
"username OR email OR phone" lookup never becomes a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubpulse.functions.expressions import fold, fold_trimmed
from clubpulse.functions.joins import spread
from clubpulse.session import checkpoint
from clubpulse.sources import requests as R
from clubpulse.sources.tables import ClubTables

IDENTIFIER_COLUMNS = ("username", "email", "phone")

PERSON_DETAILS = ("person_id", "name", "email", "phone", "username", "nickname", "color",
                  "photo", "user_type")


def identifier_values(people: DataFrame, folder=fold_trimmed,
                      columns=IDENTIFIER_COLUMNS) -> DataFrame:
    """(value, source, person_id) for each non-empty folded identifier."""
    stacked = people.select("person_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("source"), folder(F.col(c)).alias("value")) for c in columns
    ])).alias("v"))
    return (stacked.select(F.col("v.value").alias("value"), F.col("v.source").alias("source"),
                           "person_id")
            .filter(F.col("value").isNotNull() & (F.col("value") != "")))


def _lookup(t: ClubTables) -> DataFrame:
    """(type, key, pid): the lowest person_id per folded identifier value, for
    type 'N' (username, email or phone) and type 'G' (email only)."""
    values = identifier_values(t.people, folder=fold)
    any_column = (values.groupBy("value").agg(F.min("person_id").alias("pid"))
                  .withColumn("type", F.lit("N")))
    email_only = (values.filter(F.col("source") == "email").groupBy("value")
                  .agg(F.min("person_id").alias("pid")).withColumn("type", F.lit("G")))
    return any_column.unionByName(email_only).withColumnRenamed("value", "key")


def _resolve(t: ClubTables, lookups: DataFrame, keep: list[str], details) -> DataFrame:
    matched = (lookups.withColumn("key", fold(F.col("identifier")))
               .join(_lookup(t), ["type", "key"], "left"))
    people = t.people.select(*details).withColumnRenamed("person_id", "pid")
    return (matched.join(people, "pid", "left")
            .select(*keep, "identifier", F.col("pid").isNotNull().alias("found"),
                    F.col("pid").alias("person_id"),
                    *[c for c in details if c != "person_id"]))


def resolve_identifiers(t: ClubTables, identifiers: DataFrame) -> DataFrame:
    """Match a table of identifiers (column ``identifier``) against username,
    email or phone; one person each, the lowest person_id."""
    return _resolve(t, identifiers.withColumn("type", F.lit("N")), [], PERSON_DETAILS)


def resolve_emails(t: ClubTables, identifiers: DataFrame) -> DataFrame:
    """Match a table of identifiers against email only, with every people column."""
    return _resolve(t, identifiers.withColumn("type", F.lit("G")), [], t.people.columns)


def resolve_logins(t: ClubTables, api_requests: DataFrame | None = None) -> DataFrame:
    """Resolve each logged '/login' request to the lowest matching person_id.

    Type 'N' matches username, email or phone; 'G' email only; other types
    match nothing. Unparseable bodies are left out. White space is kept.
    """
    log = t.api_requests if api_requests is None else api_requests
    reqs = (R.route_requests(log, R.LOGIN).filter("parsed")
            .select("request_id", "type", "identifier"))
    return _resolve(t, reqs, ["request_id"], PERSON_DETAILS)


# How long a session lasts, by the type of the login that opened it.
SESSION_HOURS = {"N": 18, "G": 1}


def change_audit(t: ClubTables) -> DataFrame:
    """Who sent each logged change request: the person behind the login that
    opened its session, and whether the session was still valid when the request
    came. Requests without a session, or whose session no known person opened,
    name nobody."""
    log = t.api_requests
    logins = R.route_requests(log, R.LOGIN).filter("parsed").select(
        F.col("request_id").alias("session_id"), F.col("received_at").alias("login_at"), "type", "identifier")
    opened = (_resolve(t, logins, ["session_id", "login_at", "type"], ("person_id",)).filter("found")
              .drop("identifier", "found"))
    size = log.count()
    changes = R.distinct_requests(spread(log.filter(F.col("route").isin(*R.CHANGE_ROUTES)).select(
        "request_id", "received_at", "route"), size, "request_id"))
    hours = F.create_map(*[F.lit(x) for pair in SESSION_HOURS.items() for x in pair])[F.col("type")]
    over = F.col("received_at") >= F.col("login_at") + F.make_dt_interval(hours=hours)
    sessions = spread(t.table("request_sessions"), size, "request_id")
    return (changes.join(sessions, "request_id", "left").join(opened, "session_id", "left")
            .select("request_id", "route", "session_id",
                    F.when(F.col("session_id").isNull(), "none").when(F.col("person_id").isNull(), "unknown")
                    .when(over, "expired").otherwise("valid").alias("access"), "person_id", "login_at"))


# People listed in one row; a value that more share has several rows.
LISTED_PEOPLE = 50_000


def identifier_collisions(t: ClubTables, listed: int = LISTED_PEOPLE) -> DataFrame:
    """Folded identifier values held by two or more people, with the lowest id
    (the one a lookup returns), all ids and the columns they occur in.

    A placeholder that more than ``listed`` people share has its ids in several
    rows, told apart by ``part``: each covers a range of ``listed`` ids.
    """
    values = identifier_values(t.people)
    shared = (values.groupBy("value")
              .agg(F.count_distinct("person_id").alias("people"), F.min("person_id").alias("winner"),
                   F.array_sort(F.collect_set("source")).alias("sources"))
              .filter(F.col("people") >= 2))
    part = F.when(F.col("people") > listed, F.floor(F.col("person_id") / listed)).otherwise(0).cast("long")
    return (values.select("value", "person_id").distinct().join(shared, "value")
            .groupBy(F.col("value").alias("identifier"), "people", "winner", "sources", part.alias("part"))
            .agg(F.array_sort(F.collect_list("person_id")).alias("person_ids"))
            .select("identifier", "people", "winner", "person_ids", "sources", "part"))


IDENTIFIER_COLLISIONS_SQL = """
WITH v AS (
  SELECT DISTINCT value, source, person_id FROM (
    SELECT person_id, 'username' AS source, translate(lower(trim(username)), 'áéíóúüñ', 'aeiouun') AS value FROM people
    UNION ALL SELECT person_id, 'email', translate(lower(trim(email)), 'áéíóúüñ', 'aeiouun') FROM people
    UNION ALL SELECT person_id, 'phone', translate(lower(trim(phone)), 'áéíóúüñ', 'aeiouun') FROM people
  ) WHERE value IS NOT NULL AND value <> ''
)
SELECT value AS identifier, count(DISTINCT person_id) AS people, min(person_id) AS winner,
       list_sort(list(DISTINCT person_id)) AS person_ids, list_sort(list(DISTINCT source)) AS sources,
       CAST(0 AS BIGINT) AS part
FROM v GROUP BY value HAVING count(DISTINCT person_id) >= 2
"""


def identity_clusters(t: ClubTables) -> DataFrame:
    """Connected components of people linked by a shared folded identifier.

    Label propagation on the bipartite (value, person) graph: every round a
    value takes the lowest label of its people and each person the lowest
    label of its values; then each person also takes its label's own label
    (pointer jumping), so long chains of links converge in logarithmically
    many rounds. It runs until no label changes. Only values held by two or
    more people can link anyone, so the graph is cut to those first. Each
    round's labels are checkpointed to the session's checkpoint folder,
    which keeps the plan short and survives lost executors.
    """
    values = identifier_values(t.people).select("value", "person_id").distinct()
    shared = (values.groupBy("value").agg(F.count("*").alias("n")).filter(F.col("n") >= 2)
              .select("value"))
    edges = checkpoint(values.join(shared, "value"))
    labels = edges.select("person_id").distinct().withColumn("label", F.col("person_id"))
    while True:
        value_label = (edges.join(labels, "person_id")
                       .groupBy("value").agg(F.min("label").alias("label")))
        spread = (edges.join(value_label, "value")
                  .groupBy("person_id").agg(F.min("label").alias("label")))
        jumped = (spread.join(spread.select(F.col("person_id").alias("label"),
                                            F.col("label").alias("label_of_label")),
                              "label", "left")
                  .select("person_id", F.least("label", "label_of_label").alias("label")))
        new_labels = checkpoint(jumped)
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "person_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "label").filter(F.col("cluster_size") >= 2)
            .select("person_id", F.col("label").alias("cluster_id"), "cluster_size"))


IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE v AS (
  SELECT DISTINCT value, person_id FROM (
    SELECT person_id, translate(lower(trim(username)), 'áéíóúüñ', 'aeiouun') AS value FROM people
    UNION ALL SELECT person_id, translate(lower(trim(email)), 'áéíóúüñ', 'aeiouun') FROM people
    UNION ALL SELECT person_id, translate(lower(trim(phone)), 'áéíóúüñ', 'aeiouun') FROM people
  ) WHERE value IS NOT NULL AND value <> ''
), e AS (
  SELECT DISTINCT a.person_id AS src, b.person_id AS dst FROM v a JOIN v b ON a.value = b.value
), reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst
), comp AS (SELECT src AS person_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT person_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM comp QUALIFY count(*) OVER (PARTITION BY cluster_id) >= 2
"""


LOGIN_LOOKUP_SQL = """
WITH r AS (
  SELECT request_id, any_value(json_extract_string(body, '$.type')) AS type,
         any_value(json_extract_string(body, '$.identifier')) AS identifier
  FROM (SELECT * FROM api_requests WHERE route = '/login' AND json_valid(body)) q
  WHERE json_type(body) = 'OBJECT'
  GROUP BY request_id
), v AS (
  SELECT * FROM (
    SELECT person_id, 'username' AS src, translate(lower(username), 'áéíóúüñ', 'aeiouun') AS value FROM people
    UNION ALL SELECT person_id, 'email', translate(lower(email), 'áéíóúüñ', 'aeiouun') FROM people
    UNION ALL SELECT person_id, 'phone', translate(lower(phone), 'áéíóúüñ', 'aeiouun') FROM people
  ) WHERE value IS NOT NULL AND value <> ''
), m AS (
  SELECT r.request_id, min(v.person_id) AS pid FROM r JOIN v
    ON v.value = translate(lower(r.identifier), 'áéíóúüñ', 'aeiouun')
   AND (r.type = 'N' OR (r.type = 'G' AND v.src = 'email'))
  GROUP BY r.request_id
)
SELECT r.request_id, r.identifier, m.pid IS NOT NULL AS found, p.person_id, p.name, p.email, p.phone,
       p.username, p.nickname, p.color, p.photo, p.user_type
FROM r LEFT JOIN m ON m.request_id = r.request_id LEFT JOIN people p ON p.person_id = m.pid
"""

CHANGE_AUDIT_SQL = f"""
WITH login AS ({LOGIN_LOOKUP_SQL}),
l AS (
  SELECT request_id, any_value(received_at) AS login_at, any_value(json_extract_string(body, '$.type')) AS type
  FROM api_requests WHERE request_id IN (SELECT request_id FROM login WHERE found) GROUP BY request_id
), c AS (
  SELECT request_id, any_value(route) AS route, any_value(received_at) AS received_at FROM api_requests
  WHERE route IN ('/actividad_asistencia', '/evento_asistencia', '/nuevo_evento', '/evento_estado') GROUP BY request_id
)
SELECT c.request_id, c.route, s.session_id,
       CASE WHEN s.session_id IS NULL THEN 'none' WHEN l.request_id IS NULL THEN 'unknown'
            WHEN c.received_at >= l.login_at + CASE l.type WHEN 'N' THEN INTERVAL 18 HOUR ELSE INTERVAL 1 HOUR END
            THEN 'expired' ELSE 'valid' END AS access, login.person_id, l.login_at
FROM c LEFT JOIN request_sessions s ON s.request_id = c.request_id
LEFT JOIN l ON l.request_id = s.session_id LEFT JOIN login ON login.request_id = l.request_id
"""

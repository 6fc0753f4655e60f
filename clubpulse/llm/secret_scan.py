"""Find credentials in documents: known forms, and strings that look random."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known forms. A value given to a password-like name counts from 6 characters.
ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
SHORTEST_VALUE = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

# Strings put to the randomness tests.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"

# What ordinary writing does: the chance that two of its letters are equal, and
# the chance that a name or path goes over to a new word, capitals or digits
# from one character to the next.
EQUAL_LETTERS = 0.065
CLASS_CHANGES = 0.15

# A string whose neighbouring characters correlate this strongly (in standard
# deviations of a random string) is a sequence or pattern, not a secret.
PATTERN_DEVIATIONS = 3.3

FALSE_DISCOVERIES = 0.01
Z_STEP = 0.1
HIGHEST_Z = 30.0

SPAN = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression but compute it once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(numbers: Column) -> Column:
    """Running totals of an array of int. Works in blocks, as appending to one
    ever longer array would take quadratic time."""
    def extend(total: Column, block: Column) -> Column:
        return F.aggregate(
            block, F.struct(total.alias("total"), F.array().cast("array<int>").alias("all")),
            lambda acc, n: F.struct((acc["total"] + n).alias("total"),
                                    F.concat(acc["all"], F.array(acc["total"] + n)).alias("all")))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(128))
    return F.aggregate(
        F.transform(starts, lambda i: F.slice(numbers, i, 128)),
        F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("all")),
        lambda acc, block: _let(extend(acc["total"], block), lambda more: F.struct(
            more["total"].alias("total"), F.concat(acc["all"], more["all"]).alias("all"))))["all"]


def matches(text: Column, pattern: str) -> Column:
    """Where a pattern matches: array of (start, end, found), in code points
    from 0, end exclusive. Null without a match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def place(found: Column, between: Column) -> Column:
        steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.length(a) + F.length(b))
        return _let(running_totals(steps), lambda ends: F.zip_with(found, ends, lambda s, end: F.struct(
            (end - F.length(s)).alias("start"), end.alias("end"), s.alias("found"))))

    return F.when(text.rlike(pattern), _let(found, lambda f: _let(between, lambda b: place(f, b))))


def _spans(found: Column, kind: str) -> Column:
    made = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end")))
    return F.coalesce(made, F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    assigned = F.filter(matches(text, ASSIGNMENT),
                        lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= SHORTEST_VALUE)
    return F.array_sort(F.concat(_spans(assigned, "assign"), _spans(matches(text, ACCESS_KEY), "access"),
                                 _spans(matches(text, HEX_STRING), "hex")))


def randomness(string: Column) -> Column:
    """How far a string is from ordinary writing towards a random one:
    (``alphabet``, ``band``, ``z``).

    The alphabet (16, 32 or 64 signs) follows from the encoding that the
    characters allow. Chi-squared against a uniform alphabet is compared with
    the value that writing of the same length has, the number of runs of one
    character class with the number that names and paths have, and both
    deviations are added up. Serial correlation rules out patterns. ``band`` is
    the binary order of the length and ``z`` a multiple of 0.1.
    """
    n = F.length(string).cast("double")
    alphabet = (F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
                .when(string.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64))
    characters = F.split(string, "(?!^)")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    squares = total(F.transform(F.array_distinct(characters), lambda c: F.pow(
        n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0))))
    chi_squared = alphabet * squares / n - n
    written = alphabet * (1 + EQUAL_LETTERS * (n - 1)) - n
    spread = 2 * alphabet / n * F.sqrt(EQUAL_LETTERS * n * (n - 1) / 2)
    uniform = (written - chi_squared) / spread

    # Signs only part the words of a path or name, as its capitals may do.
    runs = F.size(F.regexp_extract_all(F.regexp_replace(string, "[^A-Za-z0-9]", ""),
                                       F.lit("[A-Z]*[a-z]+|[A-Z]+|[0-9]+"), F.lit(0)))
    changes = ((runs - 1 - CLASS_CHANGES * (n - 1))
               / F.sqrt(CLASS_CHANGES * (1 - CLASS_CHANGES) * (n - 1)))

    def correlation(codes: Column) -> Column:
        centred = _let(total(codes) / n, lambda mean: F.transform(codes, lambda x: x - mean))
        return _let(centred, lambda d: F.abs(
            total(F.zip_with(F.slice(d, 1, F.size(d) - 1), F.slice(d, 2, F.size(d)), lambda a, b: a * b)))
            / F.greatest(total(F.transform(d, lambda x: x * x)), F.lit(1e-9)) * F.sqrt(n))

    pattern = _let(F.transform(characters, lambda c: F.ascii(c).cast("double")), correlation) > PATTERN_DEVIATIONS
    # Values below 0 are never discoveries, so they need not be told apart.
    z = F.when(pattern, 0.0).otherwise(F.greatest(F.lit(0.0), F.least((uniform + changes) / 2 ** 0.5, F.lit(HIGHEST_Z))))
    return F.struct(alphabet.alias("alphabet"), F.floor(F.log2(n)).cast("int").alias("band"),
                    F.floor(z / Z_STEP).cast("int").alias("z"))


def random_thresholds(docs: DataFrame, text: str = "text") -> dict[tuple[int, int], int]:
    """For each alphabet and length band, the lowest ``z`` that counts as random.

    Benjamini-Hochberg over all candidates of the table: of those at or above
    the threshold, at most ``FALSE_DISCOVERIES`` are expected to be ordinary
    writing. Strings are only ranked with others of about their length, since
    long ones reach high values more easily. One row per value of ``z`` comes
    back, however many candidates there are.
    """
    tested = docs.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("s"))
    counts: dict[tuple[int, int], dict[int, int]] = {}
    for row in tested.select(randomness(F.col("s")).alias("r")).groupBy("r").count().collect():
        counts.setdefault((row.r.alphabet, row.r.band), {})[row.r.z] = row["count"]
    return {group: found for group, by_z in counts.items()
            if (found := _discoveries_from(by_z)) is not None}


def _discoveries_from(by_z: dict[int, int]) -> int | None:
    from math import erfc, sqrt
    tests, above, lowest = sum(by_z.values()), 0, None
    for z in sorted(by_z, reverse=True):
        above += by_z[z]
        if erfc(z * Z_STEP / sqrt(2)) / 2 * tests <= FALSE_DISCOVERIES * above:
            lowest = z
    return lowest


def random_strings(text: Column, thresholds: dict[tuple[int, int], int]) -> Column:
    """Spans of the candidates that pass the thresholds."""
    def passes(match: Column) -> Column:
        return _let(randomness(match["found"]), lambda r: reduce(
            lambda a, b: a | b,
            [(r["alphabet"] == k) & (r["band"] == band) & (r["z"] >= z) for (k, band), z in thresholds.items()],
            F.lit(False)))

    return _spans(F.filter(matches(text, CANDIDATE), passes), "random")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``secrets``, the spans of all secrets of a text in order: array of
    (start, rank, end) in code points, end exclusive; rank points into ``KINDS``.

    Known forms are always reported. A string that passes the randomness tests
    is added where no known form overlaps it. Null and empty texts have none,
    repeated rows are treated alike, an empty table gives an empty result and
    an input column named ``secrets`` is replaced.
    """
    thresholds = random_thresholds(docs, text)
    source = F.coalesce(F.col(text), F.lit(""))

    def merged(known: Column) -> Column:
        extra = F.filter(random_strings(source, thresholds), lambda r: ~F.exists(
            known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
        return F.array_sort(F.concat(known, extra))

    return docs.withColumn("secrets", _let(known_secrets(source), merged))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace each secret in the texts by ``mask``; overlapping ones by one.
    Rows and columns stay as they are."""
    def cut_out(source: Column, spans: Column) -> Column:
        done = F.aggregate(
            spans, F.struct(F.lit(0).alias("end"), F.lit("").alias("text")),
            lambda acc, s: F.struct(
                F.greatest(acc["end"], s["end"]).alias("end"),
                F.when(s["start"] < acc["end"], acc["text"]).otherwise(F.concat(
                    acc["text"], F.substring(source, acc["end"] + 1, s["start"] - acc["end"]), F.lit(mask))).alias("text")))
        return _let(done, lambda d: F.concat(d["text"], F.substring(source, d["end"] + 1, F.length(source))))

    found = find_secrets(docs.withColumnRenamed("secrets", "__secrets"), text)
    masked = found.withColumn(text, F.when(F.size("secrets") > 0, cut_out(F.col(text), F.col("secrets")))
                              .otherwise(F.col(text)))
    return masked.drop("secrets").withColumnRenamed("__secrets", "secrets")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document, with counts by kind, to clean a corpus before
    it is published or trained on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long")

    known = F.filter("secrets", lambda s: s["rank"] < KINDS.index("random"))
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))

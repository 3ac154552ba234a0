"""Secret scans over a ledger of text versions, in SQL expressions only.

Every version of a text is addressed by its content. The ledger holds, for each
content and version of the rules, what was found. A scan reads only contents the
ledger doesn't know under the present rules, once each, and joins the findings
back to every row that has the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import bind


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("service_token", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|xox[abeprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})", 0, 1),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    Rule("url_login", r"://[A-Za-z0-9._%+-]{1,64}:[^\s:/@]{3,64}@", 0, 1),
)
RULES_VERSION = 1  # raise it with every change of the rules, so that known contents are scanned again
LEDGER = "rules int, blob binary, spans array<struct<start:int,rank:int,end:int,kind:string>>"


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The spans of one rule in code points: matches don't overlap, and too short ones are left out.

    Splitting by the same pattern gives the stretches between the matches; their
    lengths place them.
    """
    kind, pattern = F.lit(rule.kind).alias("kind"), F.lit(rule.pattern)

    def placed(found: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        pairs = F.arrays_zip(found.alias("found"), F.transform(F.slice(gaps, 1, F.size(found)), F.length).alias("gap"))
        start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

        def add(sofar: Column, pair: Column) -> Column:
            begin = sofar["at"] + pair["gap"]
            end = begin + F.length(pair["found"])
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), kind)
            long_enough = F.length(F.regexp_extract(pair["found"], rule.pattern, rule.group)) >= rule.least
            return F.struct(end.alias("at"), F.when(long_enough, F.concat(sofar["spans"], F.array(span)))
                            .otherwise(sofar["spans"]).alias("spans"))

        return F.aggregate(pairs, start, add)["spans"]

    return F.when(text.rlike(rule.pattern), bind(F.regexp_extract_all(text, pattern, F.lit(0)), placed))


def secret_spans(text: Column) -> Column:
    """All spans of a text by start, then by the order of the rules; none for a null text."""
    return F.array_sort(F.concat(*(F.coalesce(_matches(text, rule, rank), _no_spans()) for rank, rule in enumerate(RULES))))


class SecretLedger:
    """Findings by content and rules, kept as an append-only table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.sql(f"select {', '.join(f'cast(null as {c.split(" ", 1)[1]}) {c.split(" ", 1)[0]}' for c in LEDGER.split(', '))}") \
            .where("false").write.mode("append").parquet(path)

    def known(self) -> DataFrame:
        """What is known under the present rules, one row per content."""
        return self.spark.read.schema(LEDGER).parquet(self.path).where(F.col("rules") == RULES_VERSION).drop("rules")

    def scan(self, texts: DataFrame, text: str = "text") -> None:
        """Scans the contents that are new under the present rules and adds them in one append."""
        versions = texts.select(_blob(text).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
        fresh = versions.join(self.known().select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
        found = fresh.select(F.lit(RULES_VERSION).alias("rules"), "blob", secret_spans(F.col("text")).alias("spans"))
        found.write.mode("append").parquet(self.path)

    def with_spans(self, texts: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
        """Adds the known spans to every row; an empty list where nothing was found."""
        found = self.known().where("size(spans) > 0").select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
        return texts.withColumn("_blob", _blob(text)).join(found, "_blob", "left") \
            .withColumn(spans, F.coalesce("_spans", _no_spans())).drop("_blob", "_spans")


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(sofar: Column, span: Column) -> Column:
        apart = F.array(F.substring(text, sofar["at"] + 1, span["start"] - sofar["at"]), F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(sofar["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= sofar["at"], F.concat(sofar["parts"], apart)).otherwise(sofar["parts"]).alias("parts"))

    cut = bind(F.aggregate(spans, start, step), lambda end: F.concat(
        F.array_join(end["parts"], ""), F.substring(text, end["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)

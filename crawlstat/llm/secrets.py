"""Find credentials in every version of every file, and scan each distinct text only once.

A text is known by its SHA-256, like a blob in version control. A ledger lists the findings of each
blob under a version of the rules; only blobs that the ledger lacks for the current version are
scanned. Findings are then joined back to every path and version that holds the blob.

Null texts count as empty and have no findings; repeated rows each get theirs. A column named
``spans`` in the input is kept by ``without_secrets``; ``with_findings`` replaces the column that it is told to write.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm.names import unused
from crawlstat.session import materialize
from crawlstat.sources.storage import Warehouse, default_warehouse


class Rule(NamedTuple):
    """Matches of ``pattern`` count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# A private key runs from its BEGIN line through its END line; where that is missing, through the lines of
# key characters that follow. Line breaks may be written as \n, as in JSON. No part of the pattern backtracks.
_KEY_HEADERS = r"(?:(?:\s|\\[rn])++[A-Z][A-Za-z-]{1,30}+:\x20[^\r\n\\]{0,200}+)*+"
_KEY_LINES = r"(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{20,}+)++(?:(?:[\r\n]|\\[rn])++[A-Za-z0-9+/=]{1,19}+(?=[\x20\t]*+(?:[\r\n\\\"']|$)))?+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----" + _KEY_HEADERS
    + r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----|" + _KEY_LINES + ")?+"
)

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
)
MASK = "[secret]"
LEDGER = "secret_ledger"


def rule_version(rules: tuple[Rule, ...] = RULES) -> str:
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule, leftmost first. What stands between matches gives their offsets."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked"),
    )
    span = "struct<start: int, rank: int, end: int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["before"])
        end = begin + F.coalesce(F.char_length(part["match"]), F.lit(0))
        own = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.char_length(part["checked"]) >= max(1, rule.least), F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{span}>"))


def spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings as (start, rank of the rule, end) in code points, in this order."""
    return F.array_sort(F.concat(*(_matches(text, rule, i) for i, rule in enumerate(rules))))


def _blob() -> Column:
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, rule_version, spans) for texts that ``ledger`` lacks under these rules.

    ``versions`` needs a text column; a null text is the empty blob. Append the result to the ledger.
    """
    blobs = versions.select(_blob().alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    current = F.lit(rule_version(rules))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == current).select("blob"), "blob", "left_anti")
    found = blobs.dropDuplicates(["blob"]).select("blob", current.alias("rule_version"), spans(F.col("text"), rules).alias("spans"))
    return materialize(found.hint("rebalance"))


def with_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "spans") -> DataFrame:
    """``versions`` with their findings in the column ``name``, from a ledger that covers all of them."""
    blob = unused("blob", versions)
    found = ledger.where((F.col("rule_version") == rule_version(rules)) & (F.size("spans") > 0)).select(F.col("blob").alias(blob), F.col("spans").alias(name))
    empty = F.array().cast("array<struct<start: int, rank: int, end: int>>")
    return versions.drop(name).withColumn(blob, _blob()).join(found, blob, "left").drop(blob).withColumn(name, F.coalesce(name, empty))


def updated_ledger(versions: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger in the warehouse under these rules, after scanning the texts of ``versions`` that it lacked.

    Each run appends its new blobs in one write, so a run that stops leaves the ledger as it was. Two
    runs at once may both add a blob; it is read once.
    """
    spark = versions.sparkSession
    warehouse = Warehouse(default_warehouse(spark))

    def current() -> DataFrame:
        known = warehouse.read(spark, LEDGER).where(F.col("rule_version") == rule_version(rules))
        return known.dropDuplicates(["blob"])

    new = scan_new_blobs(versions, current() if warehouse.exists(spark, LEDGER) else None, rules)
    new.write.mode("append").partitionBy("rule_version").parquet(warehouse.path(LEDGER))
    return current()


def masked(text: Column, found: Column, mask: str = MASK) -> Column:
    """``text`` with each run of touching or overlapping findings replaced by ``mask``."""
    pair = "array<struct<start: int, end: int>>"

    def merge(runs: Column, span: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(wider))).otherwise(F.concat(runs, F.array(own)))

    runs = F.aggregate(found, F.array().cast(pair), merge)
    # Text before each run, then what follows the last one.
    bounds = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["end"])).alias("start"),
        F.concat(F.transform(runs, lambda r: r["start"]), F.array(F.char_length(text))).alias("end"),
    )
    kept = F.transform(bounds, lambda b: F.substring(text, b["start"] + 1, b["end"] - b["start"]))
    return F.when(F.size(found) > 0, F.array_join(kept, mask)).otherwise(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret masked; texts without findings stay as they are."""
    name = unused("spans", documents)
    found = with_findings(documents, scan_new_blobs(documents), name=name)
    return found.withColumn("text", masked(F.col("text"), F.col(name))).select(documents.columns)


def secret_summary(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of each document, from a ledger that covers all."""
    found = with_findings(documents.select("doc_id", "text"), ledger)
    kinds = F.array(*(F.lit(r.kind) for r in RULES))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")

    def number(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{RULES[rank].kind}")

    base = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select("doc_id", *map(number, range(3)), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of each document: numbers by kind, a digest of the base kinds and the list of all."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return secret_summary(documents, updated_ledger(documents))

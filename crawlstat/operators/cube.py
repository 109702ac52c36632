"""The technology cube: real-user vitals and lab data per technology and version.

Stages:

* ``origin_vitals`` - field rows per geography (country or ``ALL``), client
  and popularity tier with good/present flags (the field side).
* ``technology_versions`` - per page, each (technology, version), the
  technology-wide ``ALL`` version and the all-technology row.
* ``origin_lab_means`` - mean lab weight and scores per client, origin,
  technology and version (the lab side). Pages are reduced to one row per
  origin and technology version before they meet the field data.
* ``cube_measures`` - the lab side joined to the field side on client and origin
  and aggregated per key ``K = (geo, client, rank, technology, version)``.
* ``audit_pass_rows`` - origins that pass each lab audit per key.

Tiers overlap: a site in the top 1k is in every tier. Field rows therefore keep
the set of their tiers. Counts, sums of bits and quantile sketches are built once for
each set and merged per tier afterwards, so no row is repeated for a tier before it is
aggregated. Partial aggregation keeps the hot ``ALL`` keys from collecting in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.functions import vitals as V

KEY = ("geo", "client", "rank", "technology", "version")
VITALS = ("fid", "cls", "lcp", "fcp", "ttfb", "inp")

# Popularity tiers: (label, upper rank bound); 'ALL' holds every origin.
TIERS = (("Top 1k", 1000), ("Top 10k", 10000), ("Top 100k", 100000), ("Top 1M", 1000000), ("Top 10M", 10000000))

# First digits of a version text, optionally with one more dotted component.
VERSION_PATTERN = r"\d+(?:\.\d+)?"

# Field month from which responsiveness is judged by INP instead of FID.
INP_FROM = dt.date(2024, 1, 1)

VERSION_ROWS = "array<struct<technology:string,version:string>>"

LAB_MEASURES = ("bytes_total", "bytes_js", "bytes_img", "accessibility", "best_practices", "performance", "seo")

# Size of the quantile sketches: groups of up to so many origins have exact medians, larger ones a
# rank error of 0.4 % in 99 of 100 cases.
SKETCH_SIZE = 800

#: Audits in one bit set.
AUDIT_BITS = 64


def tiers_of(rank: Column) -> Column:
    """Array of the tier labels a rank falls within, always ending with 'ALL'."""
    items = [F.when(rank <= bound, F.lit(label)) for label, bound in TIERS]
    return F.array_compact(F.array(*items, F.lit("ALL")))


def classify(field: DataFrame, month) -> DataFrame:
    """Add any_x / good_x flags for the six vitals and good_cwv."""
    cols = {}
    for x in VITALS:
        cols[f"any_{x}"] = V.is_non_zero(x)
        cols[f"good_{x}"] = V.is_good(x)
    resp = "fid" if dt.date.fromisoformat(str(month)) < INP_FROM else "inp"
    cols["good_cwv"] = V.is_good("lcp") & V.is_good("cls") & (V.is_good(resp) | F.col(f"fast_{resp}").isNull())
    return field.withColumns(cols)


def origin_flags(country_summary: DataFrame, device_summary: DataFrame, countries: DataFrame, month) -> DataFrame:
    """Field rows per geo and client with vitals flags, root_page and the set of their tiers."""
    triples = [c for x in VITALS for c in V.TRIPLES[x]]
    catalog = countries.select("country_code", F.col("name").alias("geo"))
    by_country = country_summary.join(catalog, "country_code").select("geo", "origin", "device", "rank", *triples)
    world = device_summary.select(F.lit("ALL").alias("geo"), "origin", "device", "rank", *triples)
    rows = by_country.unionByName(world)
    client = F.when(F.col("device") == "desktop", "desktop").when(F.col("device") == "phone", "mobile")
    rows = rows.withColumn("client", client).where(F.col("client").isNotNull())
    flagged = classify(rows, month)
    flags = [f"{k}_{x}" for x in VITALS for k in ("any", "good")] + ["good_cwv"]
    return flagged.select(
        "geo", tiers_of(F.col("rank")).alias("tiers"), "client", F.concat("origin", F.lit("/")).alias("root_page"), *flags)


def origin_vitals(flags: DataFrame) -> DataFrame:
    """One row for each tier of a field row."""
    return flags.select("geo", F.explode("tiers").alias("rank"), *[c for c in flags.columns if c not in ("geo", "tiers")])


def row_identity(df: DataFrame) -> Column:
    """A hash of all columns of a row, nulls and their places included."""
    flat = [F.col(f.name) if f.dataType.typeName() not in ("array", "map", "struct") else F.to_json(f.name, {"ignoreNullFields": "false"})
            for f in df.schema]
    return F.xxhash64(*[F.isnull(c) for c in df.columns], *flat)


def page_facts(pages: DataFrame) -> DataFrame:
    """One narrow row per distinct page row: keys, its (technology, version) pairs, the lab
    values and the audits it passes. Only rows that repeat in every column count once.

    Every lab-side stage of the cube reads this table, so the page documents
    are parsed once per month however many stages use them.
    """
    narrow = pages.select(
        row_identity(pages).alias("row"), "client", "page", "root_page", "technologies",
        J.parse("summary").alias("_s"), J.parse("lighthouse").alias("_l"),
    )
    return narrow.select(
        "row", "client", "page", "root_page",
        version_pairs(F.col("technologies")).alias("pairs"),
        J.integral("_s", "$.bytesTotal").alias("bytes_total"),
        J.integral("_s", "$.bytesJS").alias("bytes_js"),
        J.integral("_s", "$.bytesImg").alias("bytes_img"),
        J.number("_l", "$.categories.accessibility.score").alias("accessibility"),
        J.number("_l", "$.categories['best-practices'].score").alias("best_practices"),
        J.number("_l", "$.categories.performance.score").alias("performance"),
        J.number("_l", "$.categories.seo.score").alias("seo"),
        passed_audits_of(F.col("_l")).alias("audits"),
    ).distinct()


def version_pairs(technologies: Column) -> Column:
    """Array of (technology, version) rows of one page, including the ALL rows."""
    named = F.filter(technologies, lambda t: t["technology"].isNotNull())
    versions = F.flatten(F.transform(
        named,
        lambda t: F.transform(
            F.filter(F.coalesce(t["info"], F.array().cast("array<string>")),
                     lambda i: F.regexp_substr(i, F.lit(VERSION_PATTERN)).isNotNull()),
            lambda i: F.named_struct(F.lit("technology"), t["technology"],
                                     F.lit("version"), F.regexp_substr(i, F.lit(VERSION_PATTERN))),
        ),
    ))
    alls = F.transform(named, lambda t: F.named_struct(F.lit("technology"), t["technology"],
                                                        F.lit("version"), F.lit("ALL")))
    total = F.array(F.named_struct(F.lit("technology"), F.lit("ALL"), F.lit("version"), F.lit("ALL")))
    empty = F.array().cast(VERSION_ROWS)
    return F.concat(F.coalesce(versions, empty), F.coalesce(alls, empty), total)


def technology_versions(facts: DataFrame) -> DataFrame:
    """client, page, root_page, technology, version rows (no de-duplication of versions)."""
    return facts.select("client", "page", "root_page", F.inline("pairs"))


def origin_lab_means(facts: DataFrame) -> DataFrame:
    """Mean lab values per client, root_page, technology and version."""
    rows = facts.select("client", "root_page", *LAB_MEASURES, F.inline("pairs"))
    return rows.groupBy("client", "root_page", "technology", "version").agg(
        *[F.avg(m).alias(m) for m in LAB_MEASURES])


def cube_measures(lab: DataFrame, flags: DataFrame, counts: dict[str, Column], medians: bool = False) -> DataFrame:
    """The named counts, and the lab medians if wanted, of the lab side joined to the field side per key.

    ``counts`` are conditions on the joined rows. ``first`` marks one field row per geography, client and
    origin, the one with most tiers, so that origins are counted without a distinct after the join.
    """
    same = Window.partitionBy("client", "root_page", "geo").orderBy(F.desc(F.size("tiers")))
    # Dealt by the join's keys, the field rows are neither moved for the marks nor again for the join.
    marked = flags.repartition("client", "root_page").withColumn("first", F.row_number().over(same) == 1)
    built = [F.count_if(c).alias(n) for n, c in counts.items()]
    merged = [F.sum(n).alias(n) for n in counts]
    if medians:
        built += [F.kll_sketch_agg_double(F.col(m).cast("double"), SKETCH_SIZE).alias(m) for m in LAB_MEASURES]
        merged += [F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in LAB_MEASURES]
    sets = lab.join(marked, ["client", "root_page"]).groupBy("geo", "client", "tiers", "technology", "version").agg(*built)
    keyed = sets.withColumn("rank", F.explode("tiers")).groupBy(*KEY).agg(*merged)
    return keyed.select(*KEY, *counts, *(median_columns() if medians else []))


def adoption_counts() -> dict[str, Column]:
    return {"origins": F.col("first")}


def vitals_counts() -> dict[str, Column]:
    counts = {f"origins_with_{kind}_{x}": F.col(f"{kind}_{x}") for kind in ("good", "any") for x in VITALS}
    return counts | {"origins_with_good_cwv": F.col("good_cwv"), "origins_eligible_for_cwv": F.col("any_lcp") & F.col("any_cls")}


def pct_good_cwv() -> Column:
    return F.when(F.col("origins_eligible_for_cwv") > 0,
                  F.col("origins_with_good_cwv") / F.col("origins_eligible_for_cwv"))


def median_columns() -> list[Column]:
    """Medians from the merged sketches; a sketch without values has none."""
    def med(c):
        return F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(0.5)))
    scores = [med(c).cast("decimal(38,9)").alias(f"median_{c}") for c in ("accessibility", "best_practices", "performance", "seo")]
    return scores + [F.round(med(c)).cast("bigint").alias(f"median_{n}") for c, n in (
        ("bytes_total", "bytes_total"), ("bytes_js", "bytes_js"), ("bytes_img", "bytes_images"))]


def passed_audits(lighthouse_text: Column) -> Column:
    """Array of (category, id) audits the page passes, from the lab report text."""
    return passed_audits_of(J.parse(lighthouse_text))


def passed_audits_of(lh: Column) -> Column:
    """Array of (category, id) audits the page passes: score is the JSON number 1 and the
    audit's reference is outside the ``metrics`` and ``hidden`` groups."""
    categories = F.try_variant_get(lh, "$.categories", "map<string,variant>")
    audits = F.try_variant_get(lh, "$.audits", "map<string,variant>")

    def passes(ref):
        group = F.try_variant_get(ref, "$.group", "string")
        audit_id = F.try_variant_get(ref, "$.id", "string")
        score = F.try_variant_get(F.element_at(audits, audit_id), "$.score", "variant")
        is_one = J.is_number_type(F.schema_of_variant(score)) & (F.try_variant_get(score, "$", "double") == 1)
        return F.coalesce(~group.isin("metrics", "hidden"), F.lit(True)) & F.coalesce(is_one, F.lit(False)) \
            & audit_id.isNotNull()

    per_category = F.transform(
        F.map_entries(categories),
        lambda e: F.transform(
            F.filter(F.try_variant_get(e["value"], "$.auditRefs", "array<variant>"), passes),
            lambda ref: F.named_struct(F.lit("category"), e["key"],
                                       F.lit("id"), F.try_variant_get(ref, "$.id", "string")),
        ),
    )
    return F.flatten(F.filter(per_category, lambda a: a.isNotNull()))


def audit_numbers(facts: DataFrame) -> DataFrame:
    """(category, id, word, bit): the audits that some page passes, numbered. They are the few checks of the lab tool."""
    audits = facts.select(F.inline("audits")).distinct()
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("category", "id")) - 1
    return audits.select("category", "id", F.floor(number / AUDIT_BITS).cast("int").alias("word"), (number % AUDIT_BITS).alias("bit"))


def audit_pass_rows(facts: DataFrame, flags: DataFrame) -> DataFrame:
    """Per K, category and id: distinct origins passing the audit on a page using the technology.

    A page's passed audits are a few words of bits. They are combined per origin and technology version before
    they meet the field data, and each bit is summed per set of tiers; only the sums are spread over audits and tiers.
    """
    numbers = audit_numbers(facts)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    passed = facts.select("client", "page", "root_page", F.inline("audits")).join(numbers, ["category", "id"]).groupBy(
        "client", "page", "root_page", "word").agg(F.bit_or(mask).alias("passed"))
    versions = facts.select("client", "page", F.inline("pairs")).distinct()
    origins = passed.join(versions, ["client", "page"]).groupBy(
        "client", "root_page", "technology", "version", "word").agg(F.bit_or("passed").alias("passed"))
    # Tiers are nested, so the longest set of an origin's rows holds the others.
    tiers = flags.groupBy("client", "root_page", "geo").agg(F.max_by("tiers", F.size("tiers")).alias("tiers"))
    bits = [F.sum(F.shiftrightunsigned("passed", b).bitwiseAND(F.lit(1))).alias(f"b{b}") for b in range(AUDIT_BITS)]
    sums = origins.join(tiers, ["client", "root_page"]).groupBy("geo", "client", "tiers", "technology", "version", "word").agg(*bits)
    each = sums.select("geo", "client", "tiers", "technology", "version", "word", F.posexplode(F.array(*[f"b{b}" for b in range(AUDIT_BITS)])).alias("bit", "n"))
    named = each.where("n > 0").join(numbers, ["word", "bit"]).withColumn("rank", F.explode("tiers"))
    return named.groupBy(*KEY, "category", "id").agg(F.sum("n").alias("pass_origins"))

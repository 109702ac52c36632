"""The field-data job: technology cube, technology reports and lookup tables.

The cube for field month ``f`` joins per-origin lab means of the crawl of
``f`` to the real-user field data of ``f``. Reports reshape the cube per
geography, tier, technology and version, with desktop and mobile side by
side (nested) or as rows (flat); lookups summarise it for the report
service. The whole job writes the cube once and derives every report from
the written table, so the expensive join runs once per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.operators import cube as C
from crawlstat.operators import quality as Q
from crawlstat.plans import crawl
from crawlstat.session import materialize
from crawlstat.sources import tables as T

DEFAULT_FIELD_MONTH = dt.date(2025, 5, 1)

REPORT_KEY = ("date", "geo", "rank", "technology", "version")
VITAL_NAMES = (("overall", "good_cwv", "eligible_for_cwv"), ("LCP", "good_lcp", "any_lcp"),
               ("CLS", "good_cls", "any_cls"), ("FID", "good_fid", "any_fid"), ("FCP", "good_fcp", "any_fcp"),
               ("TTFB", "good_ttfb", "any_ttfb"), ("INP", "good_inp", "any_inp"))
LIGHTHOUSE_NAMES = ("accessibility", "best_practices", "performance", "seo")
WEIGHT_NAMES = (("total", "total"), ("js", "js"), ("images", "images"))


# Inputs -------------------------------------------------------------------------------------------

def field_pages(spark: SparkSession, data_dir: str, month) -> DataFrame:
    """Loaded pages (root and secondary) of the field month."""
    return crawl.loaded_pages(spark, data_dir, month)


def flags_frame(spark: SparkSession, data_dir: str, month) -> DataFrame:
    country = T.read(spark, data_dir, T.FIELD_COUNTRY_SUMMARY).where(F.col("yyyymm") == T.yyyymm(month))
    device = T.read(spark, data_dir, T.FIELD_DEVICE_SUMMARY).where(F.col("date") == F.lit(T.as_date(month)))
    return C.origin_flags(country, device, T.read(spark, data_dir, T.COUNTRY_CATALOG), month)


def _dated(df: DataFrame, month) -> DataFrame:
    return df.select(F.lit(T.as_date(month)).alias("date"), *df.columns)


# Gates --------------------------------------------------------------------------------------------

def check_country_coverage(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                           floor: int = 236) -> DataFrame:
    """Fails (one row) when the field month covers fewer than ``floor`` countries."""
    rows = T.read(spark, data_dir, T.FIELD_COUNTRY_SUMMARY).where(F.col("yyyymm") == T.yyyymm(month))
    return Q.check_country_coverage(rows, floor)


def check_device_coverage(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH, devices: int = 3,
                          ranks: int = 10) -> DataFrame:
    """Fails (one row) unless the field month has exactly ``devices`` devices and ``ranks`` rank buckets."""
    rows = T.read(spark, data_dir, T.FIELD_DEVICE_SUMMARY).where(F.col("date") == F.lit(T.as_date(month)))
    return Q.check_device_coverage(rows, devices, ranks)


# Cube stages --------------------------------------------------------------------------------------

def origin_vitals(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Field vitals flags per geography, tier, client and origin."""
    return C.origin_vitals(flags_frame(spark, data_dir, month))


def facts_frame(spark: SparkSession, data_dir: str, month) -> DataFrame:
    return C.page_facts(field_pages(spark, data_dir, month))


def technology_versions(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Per page of the month: each technology version, technology-wide and all-technology rows."""
    return C.technology_versions(facts_frame(spark, data_dir, month))


def origin_lab_means(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Mean lab page weight and category scores per client, origin, technology and version."""
    return C.origin_lab_means(facts_frame(spark, data_dir, month))


def _measures(spark, data_dir, month, counts: dict[str, Column], medians: bool = False) -> DataFrame:
    lab = C.origin_lab_means(facts_frame(spark, data_dir, month))
    return C.cube_measures(lab, flags_frame(spark, data_dir, month), counts, medians)


def cube_adoption(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Distinct origins with field data per technology version, geography, client and tier."""
    return _dated(_measures(spark, data_dir, month, C.adoption_counts()), month)


def cube_vitals(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Good and present vitals counts per technology version, geography, client and tier."""
    counts = _measures(spark, data_dir, month, C.vitals_counts())
    return _dated(counts.withColumn("pct_eligible_origins_with_good_cwv", C.pct_good_cwv()), month)


def cube_lab_medians(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Approximate medians of per-origin lab means per technology version, geography, client and tier."""
    return _dated(_measures(spark, data_dir, month, {}, medians=True), month)


def cube_audit_passes(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Origins passing each lab audit per technology version, geography, client and tier."""
    facts = materialize(facts_frame(spark, data_dir, month))
    return _dated(C.audit_pass_rows(facts, flags_frame(spark, data_dir, month)), month)


def technology_cube_frame(spark: SparkSession, data_dir: str, month) -> DataFrame:
    """The month's cube: one row per key with counts, medians and audits.

    The page facts and the field flags are each materialised once and read by
    both the measure aggregation and the audit aggregation.
    """
    facts = materialize(facts_frame(spark, data_dir, month))
    flags = materialize(flags_frame(spark, data_dir, month))
    agg = C.cube_measures(C.origin_lab_means(facts), flags, C.adoption_counts() | C.vitals_counts(), medians=True)
    audits = C.audit_pass_rows(facts, flags).groupBy(*C.KEY).agg(
        F.array_sort(F.collect_list(F.struct("category", "id", "pass_origins"))).alias("audits"))
    count_cols = [f"origins_with_good_{x}" for x in C.VITALS] + [f"origins_with_any_{x}" for x in C.VITALS] + [
        "origins_with_good_cwv", "origins_eligible_for_cwv"]
    crux_pairs = []
    for c in count_cols:
        crux_pairs += [F.lit(c), F.col(c)]
    cube = agg.join(audits, list(C.KEY), "left").select(
        F.lit(T.as_date(month)).alias("date"), *C.KEY, "origins",
        F.create_map(*crux_pairs).alias("crux"),
        C.pct_good_cwv().alias("pct_eligible_origins_with_good_cwv"),
        F.struct(*[F.col(f"median_{n}").cast("double").alias(n) for n in LIGHTHOUSE_NAMES]).alias(
            "median_lighthouse_score"),
        F.struct(F.col("median_bytes_total").alias("total"), F.col("median_bytes_js").alias("js"),
                 F.col("median_bytes_images").alias("images")).alias("median_page_weight_bytes"),
        "audits",
    )
    return cube


def technology_cube(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH, warehouse=None) -> DataFrame:
    """Replace month ``month`` of the technology cube table and return its rows."""
    wh = warehouse or crawl.Warehouse(crawl.default_warehouse(spark))
    cube = materialize(technology_cube_frame(spark, data_dir, month))
    wh.replace_partition(cube, "reports/tech_crux", month)
    return cube


# Reports from a cube ------------------------------------------------------------------------------

def _client_value(client: str, value: Column) -> Column:
    return F.max(F.when(F.col("client") == client, value))


def adoption_report(cube: DataFrame) -> DataFrame:
    return cube.groupBy(*REPORT_KEY).agg(F.struct(
        F.coalesce(_client_value("desktop", F.col("origins")), F.lit(0)).alias("desktop"),
        F.coalesce(_client_value("mobile", F.col("origins")), F.lit(0)).alias("mobile"),
    ).alias("adoption"))


def adoption_flat_report(cube: DataFrame) -> DataFrame:
    return cube.select(*REPORT_KEY, "client", "origins")


def _crux(name: str) -> Column:
    return F.element_at("crux", F.lit(f"origins_with_{name}" if not name.startswith("eligible")
                                       else f"origins_{name}"))


def vitals_report(cube: DataFrame) -> DataFrame:
    per_client = {}
    for client in ("desktop", "mobile"):
        for name, good, tested in VITAL_NAMES:
            per_client[(client, name)] = _client_value(
                client, F.struct(_crux(good).alias("good_number"), _crux(tested).alias("tested")))
    agg = cube.groupBy(*REPORT_KEY).agg(*[v.alias(f"{c}_{n}") for (c, n), v in per_client.items()])
    return agg.select(*REPORT_KEY, F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(f"desktop_{n}").alias("desktop"), F.col(f"mobile_{n}").alias("mobile"))
        for n, _g, _t in VITAL_NAMES]).alias("vitals"))


def vitals_flat_report(cube: DataFrame) -> DataFrame:
    cols = [_crux("good_cwv").alias("good_cwv"), _crux("eligible_for_cwv").alias("eligible_cwv")]
    cols += [_crux(f"good_{x}").alias(f"good_{x}") for x in C.VITALS]
    cols += [_crux(f"any_{x}").alias(f"any_{x}") for x in C.VITALS]
    return cube.select(*REPORT_KEY, "client", *cols)


def lighthouse_report(cube: DataFrame) -> DataFrame:
    agg = cube.groupBy(*REPORT_KEY).agg(*[
        _client_value(c, F.struct(F.col(f"median_lighthouse_score.{n}").alias("median_score"))).alias(f"{c}_{n}")
        for c in ("desktop", "mobile") for n in LIGHTHOUSE_NAMES])
    return agg.select(*REPORT_KEY, F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(f"desktop_{n}").alias("desktop"), F.col(f"mobile_{n}").alias("mobile"))
        for n in LIGHTHOUSE_NAMES]).alias("lighthouse"))


def lighthouse_flat_report(cube: DataFrame) -> DataFrame:
    return cube.select(*REPORT_KEY, "client", *[
        F.col(f"median_lighthouse_score.{n}").alias(f"median_score_{n}") for n in LIGHTHOUSE_NAMES])


def page_weight_report(cube: DataFrame) -> DataFrame:
    agg = cube.groupBy(*REPORT_KEY).agg(*[
        _client_value(c, F.struct(F.col(f"median_page_weight_bytes.{f}").alias("median_bytes"))).alias(f"{c}_{n}")
        for c in ("mobile", "desktop") for n, f in WEIGHT_NAMES])
    return agg.select(*REPORT_KEY, F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(f"mobile_{n}").alias("mobile"), F.col(f"desktop_{n}").alias("desktop"))
        for n, _f in WEIGHT_NAMES]).alias("page_weight"))


def page_weight_flat_report(cube: DataFrame) -> DataFrame:
    return cube.select(*REPORT_KEY, "client",
                       F.col("median_page_weight_bytes.total").alias("median_bytes_total"),
                       F.col("median_page_weight_bytes.js").alias("median_bytes_js"),
                       F.col("median_page_weight_bytes.images").alias("median_bytes_images"))


def audits_report(cube: DataFrame) -> DataFrame:
    keys = cube.select(*REPORT_KEY).distinct()
    entries = cube.select(*REPORT_KEY, "client", F.explode("audits").alias("a")).select(
        *REPORT_KEY, "client", "a.category", "a.id", "a.pass_origins")
    per_audit = entries.groupBy(*REPORT_KEY, "category", "id").agg(
        F.coalesce(_client_value("mobile", F.col("pass_origins")), F.lit(0)).alias("mobile"),
        F.coalesce(_client_value("desktop", F.col("pass_origins")), F.lit(0)).alias("desktop"))
    arrays = per_audit.groupBy(*REPORT_KEY).agg(F.array_sort(F.collect_list(F.struct(
        "category", "id", F.struct(F.col("mobile").alias("pass_origins")).alias("mobile"),
        F.struct(F.col("desktop").alias("pass_origins")).alias("desktop")))).alias("audits"))
    empty = F.array().cast(arrays.schema["audits"].dataType)
    return keys.join(arrays, list(REPORT_KEY), "left").select(*REPORT_KEY, F.coalesce("audits", empty).alias("audits"))


# Lookups ------------------------------------------------------------------------------------------

def _global(adoption: DataFrame) -> DataFrame:
    return adoption.where((F.col("geo") == "ALL") & (F.col("rank") == "ALL"))


def technologies_lookup(adoption: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = _global(adoption).where(F.col("version") == "ALL").select("technology", F.col("adoption").alias("origins"))
    cat = catalog.where(F.size("categories") > 0).select(
        F.col("name").alias("technology"), "description", "icon",
        F.array_join(F.array_sort(F.array_distinct("categories")), ", ").alias("category"),
        F.col("categories").alias("category_obj"))
    named = rows.join(cat, "technology").select("technology", "description", "icon", "category", "category_obj",
                                                 "origins")
    total = rows.where(F.col("technology") == "ALL").select(
        "technology", F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("icon"),
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("array<string>").alias("category_obj"),
        "origins")
    return named.unionByName(total)


def technologies_flat_lookup(technologies: DataFrame) -> DataFrame:
    return technologies.select("technology", "description", "icon", "category",
                               F.col("origins.desktop").alias("desktop_origins"),
                               F.col("origins.mobile").alias("mobile_origins"))


def categories_lookup(pages: DataFrame, device_summary: DataFrame, technologies: DataFrame,
                      categories: DataFrame) -> DataFrame:
    field = crawl_field_origins(device_summary)
    merged = pages.select("client", "root_page", "technologies").join(field, ["client", "root_page"], "left_semi")
    per_cat = merged.select("client", "root_page", F.explode("technologies").alias("t")).where(
        F.col("t").isNotNull()).select("client", "root_page", F.explode("t.categories").alias("category")).where(
        F.col("category").isNotNull()).groupBy("category").agg(
        F.count_distinct(F.when(F.col("client") == "desktop", F.col("root_page"))).alias("desktop"),
        F.count_distinct(F.when(F.col("client") == "mobile", F.col("root_page"))).alias("mobile"))
    members = technologies.where(F.col("technology") != "ALL").select(
        "technology", F.col("origins.mobile").alias("mobile_origins"), F.explode(F.array_distinct("category_obj")).alias("category"))
    lists = members.groupBy("category").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("mobile_origins")).alias("order"), F.col("technology")))).alias("members"))
    named = categories.select(F.col("name").alias("category"), "description").join(lists, "category").join(
        per_cat, "category", "left").select(
        "category", "description",
        F.struct(F.coalesce("desktop", F.lit(0)).alias("desktop"), F.coalesce("mobile", F.lit(0)).alias("mobile"))
        .alias("origins"),
        F.transform("members", lambda m: m["technology"]).alias("technologies"))
    total = merged.agg(
        F.count_distinct(F.when(F.col("client") == "desktop", F.col("root_page"))).alias("desktop"),
        F.count_distinct(F.when(F.col("client") == "mobile", F.col("root_page"))).alias("mobile")).select(
        F.lit("ALL").alias("category"), F.lit(None).cast("string").alias("description"),
        F.struct("desktop", "mobile").alias("origins"), F.lit(None).cast("array<string>").alias("technologies"))
    return named.unionByName(total)


def crawl_field_origins(device_summary: DataFrame) -> DataFrame:
    """(client, root_page) of field rows for desktop and phone."""
    client = F.when(F.col("device") == "desktop", "desktop").when(F.col("device") == "phone", "mobile")
    return device_summary.select(client.alias("client"), F.concat("origin", F.lit("/")).alias("root_page")).where(
        F.col("client").isNotNull()).distinct()


def categories_flat_lookup(categories: DataFrame) -> DataFrame:
    return categories.select("category", "description", F.col("origins.desktop").alias("desktop_origins"),
                             F.col("origins.mobile").alias("mobile_origins"),
                             F.array_join("technologies", ", ").alias("technologies"))


def versions_lookup(adoption: DataFrame) -> DataFrame:
    return _global(adoption).select("technology", "version", F.col("adoption").alias("origins"))


def geos_lookup(adoption: DataFrame) -> DataFrame:
    return adoption.where((F.col("rank") == "ALL") & (F.col("technology") == "ALL") & (F.col("version") == "ALL")) \
        .select("geo", F.col("adoption.mobile").alias("mobile_origins"))


def ranks_lookup(adoption: DataFrame) -> DataFrame:
    return adoption.where((F.col("geo") == "ALL") & (F.col("technology") == "ALL") & (F.col("version") == "ALL")) \
        .select("rank", F.col("adoption.mobile").alias("mobile_origins"))


# Query functions ----------------------------------------------------------------------------------

def _cube(spark, data_dir, month) -> DataFrame:
    return technology_cube_frame(spark, data_dir, month)


def tech_report_adoption(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Origins per technology version, geography and tier, desktop and mobile side by side."""
    return adoption_report(_cube(spark, data_dir, month))


def tech_report_adoption_flat(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Origins per technology version, geography, client and tier."""
    return adoption_flat_report(_cube(spark, data_dir, month))


def tech_report_vitals(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Good and tested origins per core web vital, desktop and mobile side by side."""
    return vitals_report(_cube(spark, data_dir, month))


def tech_report_vitals_flat(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Good and present vitals counts as columns per client."""
    return vitals_flat_report(_cube(spark, data_dir, month))


def tech_report_lighthouse(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Median lab category scores, desktop and mobile side by side."""
    return lighthouse_report(_cube(spark, data_dir, month))


def tech_report_lighthouse_flat(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Median lab category scores as columns per client."""
    return lighthouse_flat_report(_cube(spark, data_dir, month))


def tech_report_page_weight(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Median total, script and image bytes, mobile and desktop side by side."""
    return page_weight_report(_cube(spark, data_dir, month))


def tech_report_page_weight_flat(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Median byte counts as columns per client."""
    return page_weight_flat_report(_cube(spark, data_dir, month))


def tech_report_audits(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Origins passing each audit, mobile and desktop side by side."""
    return audits_report(_cube(spark, data_dir, month))


def _technologies(spark, data_dir, month, cube=None) -> DataFrame:
    cube = cube if cube is not None else _cube(spark, data_dir, month)
    return technologies_lookup(adoption_report(cube), T.read(spark, data_dir, T.TECHNOLOGY_CATALOG))


def tech_report_technologies(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Technology lookup with catalog details and global origin counts."""
    return _technologies(spark, data_dir, month)


def tech_report_technologies_flat(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Flat technology lookup."""
    return technologies_flat_lookup(_technologies(spark, data_dir, month))


def _categories(spark, data_dir, month, technologies=None) -> DataFrame:
    technologies = technologies if technologies is not None else _technologies(spark, data_dir, month)
    device = T.read(spark, data_dir, T.FIELD_DEVICE_SUMMARY).where(F.col("date") == F.lit(T.as_date(month)))
    return categories_lookup(field_pages(spark, data_dir, month), device, technologies,
                             T.read(spark, data_dir, T.CATEGORY_CATALOG))


def tech_report_categories(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Category lookup with origin counts and member technologies by popularity."""
    return _categories(spark, data_dir, month)


def tech_report_categories_flat(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Flat category lookup."""
    return categories_flat_lookup(_categories(spark, data_dir, month))


def tech_report_versions(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Global origin counts per technology and version."""
    return versions_lookup(adoption_report(_cube(spark, data_dir, month)))


def tech_report_geos(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Mobile origins with field data per geography."""
    return geos_lookup(adoption_report(_cube(spark, data_dir, month)))


def tech_report_ranks(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """Mobile origins with field data per tier."""
    return ranks_lookup(adoption_report(_cube(spark, data_dir, month)))


# Documents and the whole field job ----------------------------------------------------------------

REPORT_COLLECTIONS = (("adoption", adoption_report), ("core_web_vitals", vitals_report),
                      ("lighthouse", lighthouse_report), ("page_weight", page_weight_report),
                      ("audits", audits_report))


def _docs(collection: str, df: DataFrame) -> DataFrame:
    cols = [F.date_format("date", "yyyy-MM-dd").alias("date") if c == "date" else F.col(c) for c in df.columns]
    return df.select(F.lit(collection).alias("collection"), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("doc"))


def tech_documents(reports: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    parts = [_docs(name, df) for name, df in reports.items()] + [_docs(name, df) for name, df in lookups.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def legacy_documents(reports: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in ("adoption", "core_web_vitals", "lighthouse", "page_weight"):
        df = reports[name].where(F.col("version") == "ALL").drop("version")
        if name == "page_weight":
            df = df.withColumnRenamed("page_weight", "pageWeight")
        parts.append(_docs(name, df))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reports_and_lookups(spark, data_dir, month, cube: DataFrame):
    reports = {name: fn(cube) for name, fn in REPORT_COLLECTIONS}
    techs = technologies_lookup(reports["adoption"], T.read(spark, data_dir, T.TECHNOLOGY_CATALOG))
    lookups = {
        "technologies": techs,
        "categories": _categories(spark, data_dir, month, techs),
        "versions": versions_lookup(reports["adoption"]),
        "geos": geos_lookup(reports["adoption"]),
        "ranks": ranks_lookup(reports["adoption"]),
    }
    return reports, lookups


def export_tech_documents(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                          root: str | None = None) -> DataFrame:
    """Report and dictionary documents for the report service, one JSON Lines folder per collection."""
    from crawlstat.sources import exports as X

    cube = materialize(_cube(spark, data_dir, month))
    reports, lookups = _reports_and_lookups(spark, data_dir, month, cube)
    docs = tech_documents(reports, lookups)
    X.write_collections(docs, (root or X.default_export_root(spark)) + "/firestore")
    return docs


def export_legacy_tech_documents(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                                 root: str | None = None) -> DataFrame:
    """Older form of four report collections: all-version rows only, without the version field."""
    from crawlstat.sources import exports as X

    cube = materialize(_cube(spark, data_dir, month))
    reports, _lookups = _reports_and_lookups(spark, data_dir, month, cube)
    docs = legacy_documents(reports)
    X.write_collections(docs, (root or X.default_export_root(spark)) + "/firestore_legacy")
    return docs


def field_technology_run(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH, country_floor: int = 236,
                         devices: int = 3, ranks: int = 10, warehouse=None) -> DataFrame:
    """Gate the field tables, write the cube, reports and lookups of the field month, export documents."""
    from crawlstat.sources import exports as X

    wh = warehouse or crawl.Warehouse(crawl.default_warehouse(spark))
    gates = [("check_country_coverage", check_country_coverage(spark, data_dir, month, country_floor)),
             ("check_device_coverage", check_device_coverage(spark, data_dir, month, devices, ranks))]
    failing = [(name, n) for name, n in ((name, df.count()) for name, df in gates) if n > 0]
    if failing:
        return spark.createDataFrame(failing, "table string, rows bigint")

    cube = technology_cube(spark, data_dir, month, wh)
    reports, lookups = _reports_and_lookups(spark, data_dir, month, cube)
    flats = {"tech_report_adoption_flat": adoption_flat_report(cube),
             "tech_report_vitals_flat": vitals_flat_report(cube),
             "tech_report_lighthouse_flat": lighthouse_flat_report(cube),
             "tech_report_page_weight_flat": page_weight_flat_report(cube)}
    names = {"adoption": "tech_report_adoption", "core_web_vitals": "tech_report_vitals",
             "lighthouse": "tech_report_lighthouse", "page_weight": "tech_report_page_weight",
             "audits": "tech_report_audits"}
    written = {"technology_cube": wh.read_partition(spark, "reports/tech_crux", month)}
    for key, df in list(reports.items()):
        wh.replace_partition(df, f"reports/{names[key]}", month)
        written[names[key]] = wh.read_partition(spark, f"reports/{names[key]}", month)
    for name, df in flats.items():
        wh.replace_partition(df, f"reports/{name}", month)
        written[name] = wh.read_partition(spark, f"reports/{name}", month)
    lookup_names = {"technologies": "tech_report_technologies", "categories": "tech_report_categories",
                    "versions": "tech_report_versions", "geos": "tech_report_geos", "ranks": "tech_report_ranks"}
    for key, df in lookups.items():
        wh.overwrite(df, f"reports/{lookup_names[key]}")
        written[lookup_names[key]] = wh.read_snapshot(spark, f"reports/{lookup_names[key]}")
    wh.overwrite(technologies_flat_lookup(written["tech_report_technologies"]), "reports/tech_report_technologies_flat")
    written["tech_report_technologies_flat"] = wh.read_snapshot(spark, "reports/tech_report_technologies_flat")
    wh.overwrite(categories_flat_lookup(written["tech_report_categories"]), "reports/tech_report_categories_flat")
    written["tech_report_categories_flat"] = wh.read_snapshot(spark, "reports/tech_report_categories_flat")

    root = X.default_export_root(spark)
    stored_reports = {k: written[v] for k, v in names.items()}
    stored_lookups = {k: written[v] for k, v in lookup_names.items()}
    X.write_collections(tech_documents(stored_reports, stored_lookups), root + "/firestore")
    X.write_collections(legacy_documents(stored_reports), root + "/firestore_legacy")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return materialize(out)  # a rerun replaces the tables that are counted here


def technology_cube_frame_default(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH) -> DataFrame:
    """The month's cube without storing it."""
    return technology_cube_frame(spark, data_dir, month)


# Reference SQL (DuckDB) of the default-month field gates.
COUNTRY_COVERAGE_CHECK_SQL = """
SELECT count(DISTINCT country_code) AS countries FROM field_country_summary WHERE yyyymm = 202505
HAVING count(DISTINCT country_code) < 236
"""

DEVICE_COVERAGE_CHECK_SQL = """
SELECT count(DISTINCT device) AS devices, count(DISTINCT rank) AS ranks
FROM field_device_summary WHERE date = DATE '2025-05-01'
HAVING NOT (count(DISTINCT device) = 3 AND count(DISTINCT rank) = 10)
"""

ORIGIN_VITALS_SQL = """
WITH fc AS (
  SELECT c.name AS geo, f.origin, f.device, f.rank,
    fast_fid, avg_fid, slow_fid, small_cls, medium_cls, large_cls, fast_lcp, avg_lcp, slow_lcp,
    fast_fcp, avg_fcp, slow_fcp, fast_ttfb, avg_ttfb, slow_ttfb, fast_inp, avg_inp, slow_inp
  FROM field_country_summary f JOIN country_catalog c USING (country_code) WHERE yyyymm = 202505
), fd AS (
  SELECT 'ALL' AS geo, origin, device, rank,
    fast_fid, avg_fid, slow_fid, small_cls, medium_cls, large_cls, fast_lcp, avg_lcp, slow_lcp,
    fast_fcp, avg_fcp, slow_fcp, fast_ttfb, avg_ttfb, slow_ttfb, fast_inp, avg_inp, slow_inp
  FROM field_device_summary WHERE date = DATE '2025-05-01'
), rows AS (
  SELECT * FROM fc UNION ALL SELECT * FROM fd
), flags AS (
  SELECT geo, rank AS r, CASE device WHEN 'desktop' THEN 'desktop' ELSE 'mobile' END AS client,
    origin || '/' AS root_page,
    fast_fid + avg_fid + slow_fid > 0 AS any_fid, fast_fid / nullif(fast_fid + avg_fid + slow_fid, 0) >= 0.75 AS good_fid,
    small_cls + medium_cls + large_cls > 0 AS any_cls,
    small_cls / nullif(small_cls + medium_cls + large_cls, 0) >= 0.75 AS good_cls,
    fast_lcp + avg_lcp + slow_lcp > 0 AS any_lcp, fast_lcp / nullif(fast_lcp + avg_lcp + slow_lcp, 0) >= 0.75 AS good_lcp,
    fast_fcp + avg_fcp + slow_fcp > 0 AS any_fcp, fast_fcp / nullif(fast_fcp + avg_fcp + slow_fcp, 0) >= 0.75 AS good_fcp,
    fast_ttfb + avg_ttfb + slow_ttfb > 0 AS any_ttfb,
    fast_ttfb / nullif(fast_ttfb + avg_ttfb + slow_ttfb, 0) >= 0.75 AS good_ttfb,
    fast_inp + avg_inp + slow_inp > 0 AS any_inp, fast_inp / nullif(fast_inp + avg_inp + slow_inp, 0) >= 0.75 AS good_inp,
    fast_inp IS NULL AS no_inp
  FROM rows WHERE device IN ('desktop', 'phone')
)
SELECT geo,
  unnest(CASE WHEN r <= 1000 THEN ['Top 1k', 'Top 10k', 'Top 100k', 'Top 1M', 'Top 10M', 'ALL']
              WHEN r <= 10000 THEN ['Top 10k', 'Top 100k', 'Top 1M', 'Top 10M', 'ALL']
              WHEN r <= 100000 THEN ['Top 100k', 'Top 1M', 'Top 10M', 'ALL']
              WHEN r <= 1000000 THEN ['Top 1M', 'Top 10M', 'ALL']
              WHEN r <= 10000000 THEN ['Top 10M', 'ALL']
              ELSE ['ALL'] END) AS rank,
  client, root_page, any_fid, good_fid, any_cls, good_cls, any_lcp, good_lcp, any_fcp, good_fcp,
  any_ttfb, good_ttfb, any_inp, good_inp,
  good_lcp AND good_cls AND (good_inp OR no_inp) AS good_cwv
FROM flags
"""

CUBE_ADOPTION_SQL = """
WITH pages AS (
  SELECT DISTINCT client, page, root_page, technologies FROM staging_pages
  WHERE date = DATE '2025-05-01' AND client IN ('desktop', 'mobile')
), entries AS (
  SELECT client, root_page, t FROM (SELECT client, root_page, unnest(technologies) AS t FROM pages)
  WHERE t.technology IN (SELECT name FROM technology_catalog)
), infos AS (
  SELECT client, root_page, t.technology AS technology, unnest(t.info) AS i FROM entries
), tv AS (
  SELECT client, root_page, technology, regexp_extract(i, '\\d+(?:\\.\\d+)?') AS version FROM infos
  WHERE regexp_extract(i, '\\d+(?:\\.\\d+)?') <> ''
  UNION ALL SELECT client, root_page, t.technology, 'ALL' FROM entries
  UNION ALL SELECT client, root_page, 'ALL', 'ALL' FROM pages
), vitals AS (
""" + ORIGIN_VITALS_SQL.strip().replace("\n", "\n  ") + """
)
SELECT DATE '2025-05-01' AS date, v.geo, v.client, v.rank, tv.technology, tv.version,
  count(DISTINCT tv.root_page) AS origins
FROM (SELECT DISTINCT * FROM tv) tv JOIN vitals v USING (client, root_page)
GROUP BY ALL
"""

_CUBE_PAGES_SQL = """
WITH pages AS (
  SELECT DISTINCT * FROM staging_pages WHERE date = DATE '2025-05-01' AND client IN ('desktop', 'mobile')
), entries AS (
  SELECT client, page, root_page, wptid, rank, is_root_page, technologies, t FROM (
    SELECT *, unnest(technologies) AS t FROM pages)
  WHERE t.technology IN (SELECT name FROM technology_catalog)
), infos AS (
  SELECT client, page, root_page, wptid, rank, is_root_page, technologies, t.technology AS technology,
    unnest(t.info) AS i FROM entries
), tv AS (
  SELECT client, page, root_page, wptid, rank, is_root_page, technologies, technology,
    regexp_extract(i, '\\d+(?:\\.\\d+)?') AS version FROM infos
  WHERE regexp_extract(i, '\\d+(?:\\.\\d+)?') <> ''
  UNION ALL SELECT client, page, root_page, wptid, rank, is_root_page, technologies, t.technology, 'ALL' FROM entries
  UNION ALL SELECT client, page, root_page, wptid, rank, is_root_page, technologies, 'ALL', 'ALL' FROM pages
)
"""

TECHNOLOGY_VERSIONS_SQL = _CUBE_PAGES_SQL + """
SELECT client, page, root_page, technology, version FROM tv
"""


def _jnum_sql(doc: str, path: str, integral: bool = False) -> str:
    v = (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
         f"THEN TRY_CAST(json_extract({doc}, '{path}') AS DOUBLE) END")
    return f"CASE WHEN {v} = floor({v}) THEN {v} END" if integral else v


_LAB_SQL = _CUBE_PAGES_SQL + f"""
, vals AS (
  SELECT client, page, root_page, wptid, rank, is_root_page, technologies,
    {_jnum_sql('sj', '$.bytesTotal', True)} AS bytes_total,
    {_jnum_sql('sj', '$.bytesJS', True)} AS bytes_js,
    {_jnum_sql('sj', '$.bytesImg', True)} AS bytes_img,
    {_jnum_sql('lj', '$.categories.accessibility.score')} AS accessibility,
    {_jnum_sql('lj', '$.categories."best-practices".score')} AS best_practices,
    {_jnum_sql('lj', '$.categories.performance.score')} AS performance,
    {_jnum_sql('lj', '$.categories.seo.score')} AS seo
  FROM (SELECT *, TRY_CAST(summary AS JSON) AS sj, TRY_CAST(lighthouse AS JSON) AS lj FROM pages)
), lab AS (
  SELECT tv.client, tv.root_page, tv.technology, tv.version, avg(v.bytes_total) AS bytes_total,
    avg(v.bytes_js) AS bytes_js, avg(v.bytes_img) AS bytes_img, avg(v.accessibility) AS accessibility,
    avg(v.best_practices) AS best_practices, avg(v.performance) AS performance, avg(v.seo) AS seo
  FROM tv JOIN vals v ON tv.client = v.client AND tv.page = v.page AND tv.wptid IS NOT DISTINCT FROM v.wptid
    AND tv.rank IS NOT DISTINCT FROM v.rank AND tv.is_root_page IS NOT DISTINCT FROM v.is_root_page
    AND tv.technologies IS NOT DISTINCT FROM v.technologies AND tv.root_page = v.root_page
  GROUP BY ALL
)
"""

ORIGIN_LAB_MEANS_SQL = _LAB_SQL + """
SELECT * FROM lab
"""

CUBE_VITALS_SQL = _LAB_SQL + """
, vitals AS (
""" + ORIGIN_VITALS_SQL.strip().replace("\n", "\n  ") + """
), joined AS (
  SELECT * FROM lab JOIN vitals USING (client, root_page)
)
SELECT DATE '2025-05-01' AS date, geo, client, rank, technology, version,
  count(*) FILTER (WHERE good_fid) AS origins_with_good_fid, count(*) FILTER (WHERE good_cls) AS origins_with_good_cls,
  count(*) FILTER (WHERE good_lcp) AS origins_with_good_lcp, count(*) FILTER (WHERE good_fcp) AS origins_with_good_fcp,
  count(*) FILTER (WHERE good_ttfb) AS origins_with_good_ttfb, count(*) FILTER (WHERE good_inp) AS origins_with_good_inp,
  count(*) FILTER (WHERE any_fid) AS origins_with_any_fid, count(*) FILTER (WHERE any_cls) AS origins_with_any_cls,
  count(*) FILTER (WHERE any_lcp) AS origins_with_any_lcp, count(*) FILTER (WHERE any_fcp) AS origins_with_any_fcp,
  count(*) FILTER (WHERE any_ttfb) AS origins_with_any_ttfb, count(*) FILTER (WHERE any_inp) AS origins_with_any_inp,
  count(*) FILTER (WHERE good_cwv) AS origins_with_good_cwv, count(*) FILTER (WHERE any_lcp AND any_cls) AS origins_eligible_for_cwv,
  count(*) FILTER (WHERE good_cwv) / nullif(count(*) FILTER (WHERE any_lcp AND any_cls), 0) AS pct_eligible_origins_with_good_cwv
FROM joined GROUP BY ALL
"""

_PASSED_AUDITS_FRAGMENT = """
, cats AS (
  SELECT client, page, root_page, lj, unnest(json_keys(lj, '$.categories')) AS category
  FROM (SELECT *, TRY_CAST(lighthouse AS JSON) AS lj FROM pages)
  WHERE json_type(lj, '$.categories') = 'OBJECT'
), refs AS (
  SELECT client, page, root_page, lj, category,
    unnest(TRY_CAST(json_extract(lj, '$.categories."' || category || '".auditRefs') AS JSON[])) AS ref
  FROM cats
), passed AS (
  SELECT DISTINCT client, page, root_page, category, json_extract_string(ref, '$.id') AS id
  FROM refs
  WHERE json_extract_string(ref, '$.id') IS NOT NULL
    AND coalesce(json_extract_string(ref, '$.group') NOT IN ('metrics', 'hidden'), true)
    AND json_type(lj, '$.audits."' || json_extract_string(ref, '$.id') || '".score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract(lj, '$.audits."' || json_extract_string(ref, '$.id') || '".score') AS DOUBLE) = 1
)
"""

_VITALS_FRAGMENT = """
, vitals AS (
""" + ORIGIN_VITALS_SQL.strip().replace("\n", "\n  ") + """
)
"""

_AUDIT_ROWS_FRAGMENT = """
, audit_rows AS (
  SELECT v.geo, v.client, v.rank, t.technology, t.version, p.category, p.id,
    count(DISTINCT p.root_page) AS pass_origins
  FROM passed p JOIN (SELECT DISTINCT client, page, technology, version FROM tv) t USING (client, page)
  JOIN vitals v ON v.client = p.client AND v.root_page = p.root_page
  GROUP BY ALL
)
"""

CUBE_AUDIT_PASSES_SQL = _CUBE_PAGES_SQL + _PASSED_AUDITS_FRAGMENT + _VITALS_FRAGMENT + _AUDIT_ROWS_FRAGMENT + """
SELECT DATE '2025-05-01' AS date, * FROM audit_rows
"""

# The whole cube, one row per key, as the reports read it.
_CUBE_SQL = _LAB_SQL + _PASSED_AUDITS_FRAGMENT + _VITALS_FRAGMENT + _AUDIT_ROWS_FRAGMENT + """
, joined AS (
  SELECT * FROM lab JOIN vitals USING (client, root_page)
), agg AS (
  SELECT geo, client, rank, technology, version, count(DISTINCT root_page) AS origins,
    count(*) FILTER (WHERE good_fid) AS good_fid, count(*) FILTER (WHERE good_cls) AS good_cls,
    count(*) FILTER (WHERE good_lcp) AS good_lcp, count(*) FILTER (WHERE good_fcp) AS good_fcp,
    count(*) FILTER (WHERE good_ttfb) AS good_ttfb, count(*) FILTER (WHERE good_inp) AS good_inp,
    count(*) FILTER (WHERE any_fid) AS any_fid, count(*) FILTER (WHERE any_cls) AS any_cls,
    count(*) FILTER (WHERE any_lcp) AS any_lcp, count(*) FILTER (WHERE any_fcp) AS any_fcp,
    count(*) FILTER (WHERE any_ttfb) AS any_ttfb, count(*) FILTER (WHERE any_inp) AS any_inp,
    count(*) FILTER (WHERE good_cwv) AS good_cwv, count(*) FILTER (WHERE any_lcp AND any_cls) AS eligible_cwv,
    CAST(quantile_disc(accessibility, 0.5) AS DECIMAL(38, 9)) AS median_accessibility,
    CAST(quantile_disc(best_practices, 0.5) AS DECIMAL(38, 9)) AS median_best_practices,
    CAST(quantile_disc(performance, 0.5) AS DECIMAL(38, 9)) AS median_performance,
    CAST(quantile_disc(seo, 0.5) AS DECIMAL(38, 9)) AS median_seo,
    CAST(round(quantile_disc(bytes_total, 0.5)) AS BIGINT) AS median_bytes_total,
    CAST(round(quantile_disc(bytes_js, 0.5)) AS BIGINT) AS median_bytes_js,
    CAST(round(quantile_disc(bytes_img, 0.5)) AS BIGINT) AS median_bytes_images
  FROM joined GROUP BY ALL
), audit_lists AS (
  SELECT geo, client, rank, technology, version,
    list({'category': category, 'id': id, 'pass_origins': pass_origins} ORDER BY category, id) AS audits
  FROM audit_rows GROUP BY ALL
), cube AS (
  SELECT DATE '2025-05-01' AS date, a.*, l.audits FROM agg a
  LEFT JOIN audit_lists l USING (geo, client, rank, technology, version)
), report_keys AS (
  SELECT DISTINCT date, geo, rank, technology, version FROM cube
), desktop AS (
  SELECT * FROM cube WHERE client = 'desktop'
), mobile AS (
  SELECT * FROM cube WHERE client = 'mobile'
), pair AS (
  SELECT k.date, k.geo, k.rank, k.technology, k.version,
    d.origins AS d_origins, m.origins AS m_origins, d AS d_row, m AS m_row
  FROM report_keys k
  LEFT JOIN desktop d USING (geo, rank, technology, version)
  LEFT JOIN mobile m USING (geo, rank, technology, version)
)
"""

CUBE_LAB_MEDIANS_SQL = _CUBE_SQL + """
SELECT date, geo, client, rank, technology, version, median_accessibility, median_best_practices,
  median_performance, median_seo, median_bytes_total, median_bytes_js, median_bytes_images
FROM cube
"""

TECHNOLOGY_CUBE_SQL = _CUBE_SQL + """
SELECT date, geo, client, rank, technology, version, origins,
  MAP {'origins_with_good_fid': good_fid, 'origins_with_good_cls': good_cls, 'origins_with_good_lcp': good_lcp,
       'origins_with_good_fcp': good_fcp, 'origins_with_good_ttfb': good_ttfb, 'origins_with_good_inp': good_inp,
       'origins_with_any_fid': any_fid, 'origins_with_any_cls': any_cls, 'origins_with_any_lcp': any_lcp,
       'origins_with_any_fcp': any_fcp, 'origins_with_any_ttfb': any_ttfb, 'origins_with_any_inp': any_inp,
       'origins_with_good_cwv': good_cwv, 'origins_eligible_for_cwv': eligible_cwv} AS crux,
  good_cwv / nullif(eligible_cwv, 0) AS pct_eligible_origins_with_good_cwv,
  {'accessibility': CAST(median_accessibility AS DOUBLE), 'best_practices': CAST(median_best_practices AS DOUBLE),
   'performance': CAST(median_performance AS DOUBLE), 'seo': CAST(median_seo AS DOUBLE)} AS median_lighthouse_score,
  {'total': median_bytes_total, 'js': median_bytes_js, 'images': median_bytes_images} AS median_page_weight_bytes,
  audits
FROM cube
"""

TECH_REPORT_ADOPTION_FLAT_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, client, origins FROM cube
"""

TECH_REPORT_VITALS_FLAT_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, client, good_cwv, eligible_cwv, good_fid, good_cls, good_lcp,
  good_fcp, good_ttfb, good_inp, any_fid, any_cls, any_lcp, any_fcp, any_ttfb, any_inp
FROM cube
"""

TECH_REPORT_LIGHTHOUSE_FLAT_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, client,
  CAST(median_accessibility AS DOUBLE) AS median_score_accessibility,
  CAST(median_best_practices AS DOUBLE) AS median_score_best_practices,
  CAST(median_performance AS DOUBLE) AS median_score_performance,
  CAST(median_seo AS DOUBLE) AS median_score_seo
FROM cube
"""

TECH_REPORT_PAGE_WEIGHT_FLAT_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, client, median_bytes_total, median_bytes_js, median_bytes_images
FROM cube
"""

TECH_REPORT_ADOPTION_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version,
  {'desktop': coalesce(d_origins, 0), 'mobile': coalesce(m_origins, 0)} AS adoption
FROM pair
"""

TECH_REPORT_VITALS_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, [
  {'name': 'overall',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_cwv, 'tested': d_row.eligible_cwv} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_cwv, 'tested': m_row.eligible_cwv} END},
  {'name': 'LCP',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_lcp, 'tested': d_row.any_lcp} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_lcp, 'tested': m_row.any_lcp} END},
  {'name': 'CLS',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_cls, 'tested': d_row.any_cls} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_cls, 'tested': m_row.any_cls} END},
  {'name': 'FID',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_fid, 'tested': d_row.any_fid} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_fid, 'tested': m_row.any_fid} END},
  {'name': 'FCP',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_fcp, 'tested': d_row.any_fcp} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_fcp, 'tested': m_row.any_fcp} END},
  {'name': 'TTFB',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_ttfb, 'tested': d_row.any_ttfb} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_ttfb, 'tested': m_row.any_ttfb} END},
  {'name': 'INP',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'good_number': d_row.good_inp, 'tested': d_row.any_inp} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'good_number': m_row.good_inp, 'tested': m_row.any_inp} END}
] AS vitals
FROM pair
"""

TECH_REPORT_LIGHTHOUSE_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, [
  {'name': 'accessibility',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_score': CAST(d_row.median_accessibility AS DOUBLE)} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_score': CAST(m_row.median_accessibility AS DOUBLE)} END},
  {'name': 'best_practices',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_score': CAST(d_row.median_best_practices AS DOUBLE)} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_score': CAST(m_row.median_best_practices AS DOUBLE)} END},
  {'name': 'performance',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_score': CAST(d_row.median_performance AS DOUBLE)} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_score': CAST(m_row.median_performance AS DOUBLE)} END},
  {'name': 'seo',
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_score': CAST(d_row.median_seo AS DOUBLE)} END,
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_score': CAST(m_row.median_seo AS DOUBLE)} END}
] AS lighthouse
FROM pair
"""

TECH_REPORT_PAGE_WEIGHT_SQL = _CUBE_SQL + """
SELECT date, geo, rank, technology, version, [
  {'name': 'total',
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_bytes': m_row.median_bytes_total} END,
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_bytes': d_row.median_bytes_total} END},
  {'name': 'js',
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_bytes': m_row.median_bytes_js} END,
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_bytes': d_row.median_bytes_js} END},
  {'name': 'images',
   'mobile': CASE WHEN m_origins IS NOT NULL THEN {'median_bytes': m_row.median_bytes_images} END,
   'desktop': CASE WHEN d_origins IS NOT NULL THEN {'median_bytes': d_row.median_bytes_images} END}
] AS page_weight
FROM pair
"""

TECH_REPORT_AUDITS_SQL = _CUBE_SQL + """
, audit_entries AS (
  SELECT geo, rank, technology, version, category, id,
    coalesce(max(pass_origins) FILTER (WHERE client = 'mobile'), 0) AS mobile,
    coalesce(max(pass_origins) FILTER (WHERE client = 'desktop'), 0) AS desktop
  FROM audit_rows GROUP BY ALL
), lists AS (
  SELECT geo, rank, technology, version,
    list({'category': category, 'id': id, 'mobile': {'pass_origins': mobile}, 'desktop': {'pass_origins': desktop}}
         ORDER BY category, id) AS audits
  FROM audit_entries GROUP BY ALL
)
SELECT k.date, k.geo, k.rank, k.technology, k.version, coalesce(l.audits, []) AS audits
FROM report_keys k LEFT JOIN lists l USING (geo, rank, technology, version)
"""

_TECHNOLOGIES_FRAGMENT = """
, global AS (
  SELECT technology, {'desktop': coalesce(d_origins, 0), 'mobile': coalesce(m_origins, 0)} AS origins
  FROM pair WHERE geo = 'ALL' AND rank = 'ALL' AND version = 'ALL'
), technologies AS (
  SELECT g.technology, c.description, c.icon, array_to_string(list_sort(list_distinct(c.categories)), ', ') AS category,
    c.categories AS category_obj, g.origins
  FROM global g JOIN technology_catalog c ON c.name = g.technology WHERE len(c.categories) > 0
  UNION ALL
  SELECT technology, NULL, NULL, NULL, NULL, origins FROM global WHERE technology = 'ALL'
)
"""

TECH_REPORT_TECHNOLOGIES_SQL = _CUBE_SQL + _TECHNOLOGIES_FRAGMENT + """
SELECT * FROM technologies
"""

TECH_REPORT_TECHNOLOGIES_FLAT_SQL = _CUBE_SQL + _TECHNOLOGIES_FRAGMENT + """
SELECT technology, description, icon, category, origins.desktop AS desktop_origins, origins.mobile AS mobile_origins
FROM technologies
"""

TECH_REPORT_VERSIONS_SQL = _CUBE_SQL + """
SELECT technology, version, {'desktop': coalesce(d_origins, 0), 'mobile': coalesce(m_origins, 0)} AS origins
FROM pair WHERE geo = 'ALL' AND rank = 'ALL'
"""

TECH_REPORT_GEOS_SQL = _CUBE_SQL + """
SELECT geo, coalesce(m_origins, 0) AS mobile_origins FROM pair
WHERE rank = 'ALL' AND technology = 'ALL' AND version = 'ALL'
"""

TECH_REPORT_RANKS_SQL = _CUBE_SQL + """
SELECT rank, coalesce(m_origins, 0) AS mobile_origins FROM pair
WHERE geo = 'ALL' AND technology = 'ALL' AND version = 'ALL'
"""

_CATEGORIES_FRAGMENT = _TECHNOLOGIES_FRAGMENT + """
, field_origins AS (
  SELECT DISTINCT CASE device WHEN 'desktop' THEN 'desktop' ELSE 'mobile' END AS client, origin || '/' AS root_page
  FROM field_device_summary WHERE date = DATE '2025-05-01' AND device IN ('desktop', 'phone')
), merged AS (
  SELECT DISTINCT p.client, p.root_page, p.technologies FROM pages p
  JOIN field_origins f ON f.client = p.client AND f.root_page = p.root_page
), merged_categories AS (
  SELECT client, root_page, unnest(t.categories) AS category FROM (
    SELECT client, root_page, unnest(technologies) AS t FROM merged) WHERE t IS NOT NULL
), counts AS (
  SELECT category, count(DISTINCT root_page) FILTER (WHERE client = 'desktop') AS desktop,
    count(DISTINCT root_page) FILTER (WHERE client = 'mobile') AS mobile
  FROM merged_categories WHERE category IS NOT NULL GROUP BY category
), members AS (
  SELECT category, list(technology ORDER BY mobile_origins DESC, technology) AS technologies FROM (
    SELECT technology, origins.mobile AS mobile_origins, unnest(category_obj) AS category
    FROM technologies WHERE technology <> 'ALL')
  GROUP BY category
), categories AS (
  SELECT c.name AS category, c.description,
    {'desktop': coalesce(n.desktop, 0), 'mobile': coalesce(n.mobile, 0)} AS origins, m.technologies
  FROM category_catalog c JOIN members m ON m.category = c.name LEFT JOIN counts n ON n.category = c.name
  UNION ALL
  SELECT 'ALL', NULL,
    {'desktop': count(DISTINCT root_page) FILTER (WHERE client = 'desktop'),
     'mobile': count(DISTINCT root_page) FILTER (WHERE client = 'mobile')}, NULL
  FROM merged
)
"""

TECH_REPORT_CATEGORIES_SQL = _CUBE_SQL + _CATEGORIES_FRAGMENT + """
SELECT * FROM categories
"""

TECH_REPORT_CATEGORIES_FLAT_SQL = _CUBE_SQL + _CATEGORIES_FRAGMENT + """
SELECT category, description, origins.desktop AS desktop_origins, origins.mobile AS mobile_origins,
  array_to_string(technologies, ', ') AS technologies
FROM categories
"""

_WRITTEN_TABLES = (
    ("technology_cube", TECHNOLOGY_CUBE_SQL), ("tech_report_adoption", TECH_REPORT_ADOPTION_SQL),
    ("tech_report_vitals", TECH_REPORT_VITALS_SQL), ("tech_report_lighthouse", TECH_REPORT_LIGHTHOUSE_SQL),
    ("tech_report_page_weight", TECH_REPORT_PAGE_WEIGHT_SQL), ("tech_report_audits", TECH_REPORT_AUDITS_SQL),
    ("tech_report_adoption_flat", TECH_REPORT_ADOPTION_FLAT_SQL),
    ("tech_report_vitals_flat", TECH_REPORT_VITALS_FLAT_SQL),
    ("tech_report_lighthouse_flat", TECH_REPORT_LIGHTHOUSE_FLAT_SQL),
    ("tech_report_page_weight_flat", TECH_REPORT_PAGE_WEIGHT_FLAT_SQL),
    ("tech_report_technologies", TECH_REPORT_TECHNOLOGIES_SQL), ("tech_report_categories", TECH_REPORT_CATEGORIES_SQL),
    ("tech_report_versions", TECH_REPORT_VERSIONS_SQL), ("tech_report_geos", TECH_REPORT_GEOS_SQL),
    ("tech_report_ranks", TECH_REPORT_RANKS_SQL), ("tech_report_technologies_flat", TECH_REPORT_TECHNOLOGIES_FLAT_SQL),
    ("tech_report_categories_flat", TECH_REPORT_CATEGORIES_FLAT_SQL),
)

FIELD_TECHNOLOGY_RUN_SQL = """
WITH countries AS (
""" + COUNTRY_COVERAGE_CHECK_SQL + """
), devices AS (
""" + DEVICE_COVERAGE_CHECK_SQL + """
), fails AS (
  SELECT 'check_country_coverage' AS "table", count(*) AS rows FROM countries HAVING count(*) > 0
  UNION ALL SELECT 'check_device_coverage', count(*) FROM devices HAVING count(*) > 0
), written AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{name}' AS \"table\", count(*) AS rows FROM (\n{sql}\n  )" for name, sql in _WRITTEN_TABLES) + """
)
SELECT * FROM fails
UNION ALL
SELECT * FROM written WHERE NOT EXISTS (SELECT 1 FROM fails)
"""

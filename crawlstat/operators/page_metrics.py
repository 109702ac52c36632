"""Computing families of page metrics from one narrow per-page value table.

``page_values`` reads the parsed page documents once (see
``operators.documents``) and projects one narrow row per page: the crawl
date, client, page, lens array and one numeric column per metric value that
the requested families need. Every family then aggregates from that table:
the metrics are unpivoted into ``(metric, value)`` rows, and one grouped
aggregate over ``(date, metric, client, lens[, bin])`` produces every report
of the family. Counts and rates are summed, and values sketched, per set of lenses before the lens
array is exploded. Partial aggregation runs before
the shuffle, so the shuffled data is one row per group and bin per task, not
per page, and several months are computed in the same job with the date as a
grouping key.

Because the value table is narrow (a few dozen numbers per page), a run of
many families can materialise it once and aggregate every family from it,
instead of parsing the documents once per family.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlstat.functions.numbers import round_half_away
from crawlstat.operators.documents import LIGHTHOUSE_NONEMPTY
from crawlstat.operators.histogram import histogram
from crawlstat.operators.percentiles import QUANTILE_NAMES, both_grids, merged, pick, sketch

KEYS = ("date", "metric", "client", "lens")
CARRIED = ("date", "client", "page", "lenses", LIGHTHOUSE_NONEMPTY)


def histogram_column(metric: str) -> str:
    return f"h__{metric}"


def percentile_column(metric: str) -> str:
    return f"p__{metric}"


def rate_columns(metric: str) -> tuple[str, str]:
    return f"n__{metric}", f"d__{metric}"


def page_values(docs: DataFrame, histograms=(), percentiles=(), rates=(), extra: dict | None = None) -> DataFrame:
    """One narrow row per page: carried keys plus the value columns of the given specs.

    ``rates`` is a sequence of (metric, numerator, denominator) columns.
    """
    # The lab report is the largest document; it is parsed only when a metric reads it.
    carried = [c for c in CARRIED if c != LIGHTHOUSE_NONEMPTY]
    if any(getattr(s, "needs_report", False) for s in percentiles):
        carried.append(LIGHTHOUSE_NONEMPTY)
    cols = [c for c in carried if c in docs.columns]
    named = {}
    for s in histograms:
        named[histogram_column(s.metric)] = s.value().cast("double")
    for s in percentiles:
        named[percentile_column(s.metric)] = s.value().cast("double")
    for metric, num, den in rates:
        n, d = rate_columns(metric)
        named[n] = num.cast("bigint")
        named[d] = den.cast("bigint")
    named.update(extra or {})
    return docs.select(*cols, *[c.alias(n) for n, c in named.items()])


def histogram_family(values: DataFrame, specs, bin_type: str = "double") -> DataFrame:
    """Histograms of several metrics: date, metric, client, lens, bin, volume, pdf, cdf."""
    items = []
    for s in specs:
        v = F.col(histogram_column(s.metric))
        b = s.bin(v).cast(bin_type)
        kept = F.lit(True) if s.keep is None else F.coalesce(s.keep(v, b), F.lit(False))
        if not s.keep_null_bin:
            kept = kept & b.isNotNull()
        items.append(F.when(kept, F.named_struct(F.lit("metric"), F.lit(s.metric), F.lit("bin"), b)))
    rows = values.select("date", "client", "lenses", F.inline(F.array_compact(F.array(*items))))
    return histogram(_per_lens(rows, ["metric", "bin"], n=F.count("*")), list(KEYS), "bin", weight="n")


def _per_lens(rows: DataFrame, keys: Sequence[str], **sums: Column) -> DataFrame:
    """``sums`` (or sketches) per date, client, set of lenses and ``keys``, one row for each lens of the set.

    Pages share few sets of lenses, so what is repeated for each lens are group sums, not pages.
    """
    grouped = rows.groupBy("date", "client", "lenses", *keys).agg(*[c.alias(name) for name, c in sums.items()])
    return grouped.withColumn("lens", F.explode("lenses")).drop("lenses")


def _lookup(specs, attr) -> Column:
    pairs = []
    for s in specs:
        pairs += [F.lit(s.metric), F.lit(getattr(s, attr))]
    return F.element_at(F.create_map(*pairs), F.col("metric"))


def percentile_family(values: DataFrame, specs) -> DataFrame:
    """Percentiles of several metrics: date, metric, client, lens, p10 ... p90."""
    items = []
    for s in specs:
        v = F.col(percentile_column(s.metric))
        counted = F.lit(True) if s.counted is None else F.coalesce(s.counted(v), F.lit(False))
        items.append(F.when(counted, F.named_struct(F.lit("metric"), F.lit(s.metric), F.lit("v"), v)))
    rows = values.select("date", "client", "lenses", F.inline(F.array_compact(F.array(*items))))
    per_lens = _per_lens(rows, ["metric"], sketch=sketch(F.col("v")))
    agg = per_lens.groupBy(*KEYS).agg(merged(F.col("sketch")).alias("sketch")).withColumn("q", both_grids(F.col("sketch")))
    grid_a = _lookup(specs, "grid") == F.lit("A")
    divisor = _lookup(specs, "divisor")
    rounded = _lookup(specs, "rounded")
    out = agg.select(
        *KEYS,
        *[
            F.when(rounded, round_half_away(pick(F.col("q"), grid_a, i) / divisor, 2))
            .otherwise(pick(F.col("q"), grid_a, i) / divisor)
            .alias(name)
            for i, name in enumerate(QUANTILE_NAMES)
        ],
    )
    drop = [s.metric for s in specs if s.drop_null_p50]
    if drop:
        out = out.where(~(F.col("metric").isin(*drop) & F.col("p50").isNull()))
    return out


def rate_family(values: DataFrame, metrics: Sequence[str], places: int = 2) -> DataFrame:
    """Percent rates from per-page (numerator, denominator) columns:
    ``percent = 100 * sum(numerator) / sum(denominator)`` per date, client and
    lens, for groups with a positive denominator. Also returns the numerator sum."""
    items = []
    for m in metrics:
        n, d = rate_columns(m)
        items.append(F.named_struct(F.lit("metric"), F.lit(m), F.lit("num"), F.col(n), F.lit("den"), F.col(d)))
    rows = values.select("date", "client", "lenses", F.inline(F.array(*items)))
    per_lens = _per_lens(rows, ["metric"], num=F.sum("num"), den=F.sum("den"))
    agg = per_lens.groupBy(*KEYS).agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    return agg.where(F.col("den") > 0).select(
        *KEYS,
        F.col("num").alias("num_urls"),
        round_half_away(F.col("num") * 100.0 / F.col("den"), places).alias("percent"),
    )


def distinct_page_rate(values: DataFrame, metric: str, flag: str) -> DataFrame:
    """percent of distinct pages whose ``flag`` holds on at least one row, per date, client and lens."""
    per_page = values.select("date", "client", "page", F.explode("lenses").alias("lens"),
                             F.col(flag).cast("int").alias("hit")).groupBy(
        "date", "client", "lens", "page").agg(F.max("hit").alias("hit"))
    rates = per_page.groupBy("date", "client", "lens").agg(
        round_half_away(F.sum("hit") * 100.0 / F.count(F.lit(1)), 2).alias("percent"))
    return rates.withColumn("metric", F.lit(metric))


def page_counts(values: DataFrame, metric: str) -> DataFrame:
    """Number of page rows per date, client and lens."""
    return _per_lens(values, [], n=F.count("*")).groupBy("date", "client", "lens").agg(
        F.sum("n").alias("urls")).withColumn("metric", F.lit(metric))

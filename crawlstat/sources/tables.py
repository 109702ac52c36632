"""Readers for the staged crawl, the field data and the catalogs.

Every table is a Parquet dataset named ``<name>.parquet`` under a data
directory. Readers return lazy DataFrames; month filters written by callers
are pushed down into the Parquet scan, so one month of a multi-month landing
table is read without touching the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The clients a crawl is run for; other spellings in staging are not loaded.
CLIENTS = ("desktop", "mobile")

STAGING_PAGES = "staging_pages"
STAGING_REQUESTS = "staging_requests"
STAGING_PARSED_CSS = "staging_parsed_css"
TECHNOLOGY_CATALOG = "technology_catalog"
CATEGORY_CATALOG = "category_catalog"
COUNTRY_CATALOG = "country_catalog"
FIELD_DEVICE_SUMMARY = "field_device_summary"
FIELD_COUNTRY_SUMMARY = "field_country_summary"
FIELD_HISTOGRAMS = "field_histograms"
REPORT_ARCHIVE = "report_archive"

# The 20 custom metric documents of a page, in stored order.
CUSTOM_METRIC_FIELDS = (
    "a11y", "cms", "cookies", "css_variables", "ecommerce", "element_count", "javascript", "markup",
    "media", "origin_trials", "performance", "privacy", "responsive_images", "robots_txt", "security",
    "structured_data", "third_parties", "well_known", "wpt_bodies", "other",
)


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_of(data_dir, name))


def as_date(month) -> dt.date:
    if isinstance(month, dt.datetime):
        return month.date()
    if isinstance(month, dt.date):
        return month
    return dt.date.fromisoformat(str(month))


def as_months(month) -> list[dt.date]:
    """One month or a sequence of months as a list of dates."""
    if isinstance(month, (list, tuple, set, frozenset)):
        return sorted({as_date(m) for m in month})
    return [as_date(month)]


def previous_month(month) -> dt.date:
    d = as_date(month)
    return (d.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def yyyymm(month) -> int:
    d = as_date(month)
    return d.year * 100 + d.month


def known_client(client: Column | None = None) -> Column:
    return (F.col("client") if client is None else client).isin(*CLIENTS)


def crawl_month(df: DataFrame, month) -> DataFrame:
    """Rows of one crawl date (or of several) for the two known clients."""
    months = as_months(month)
    on_date = (F.col("date") == F.lit(months[0])) if len(months) == 1 else F.col("date").isin(*months)
    return df.where(on_date & known_client())


def root_pages(df: DataFrame, month) -> DataFrame:
    """Root pages of one crawl date (or of several) for the two known clients."""
    return crawl_month(df, month).where(F.col("is_root_page"))

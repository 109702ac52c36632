"""The page metric catalog: how each lab metric reads, bins and summarises a page.

A metric is a declarative spec over the parsed page documents (see
``operators.documents``). Histogram specs give the value, the bin and which
rows are kept; percentile specs give the value, the grid, the rows counted,
the unit divisor and whether to round. A family of specs is computed from one
scan of the pages (``operators.page_metrics``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.operators.documents import LIGHTHOUSE, LIGHTHOUSE_NONEMPTY, PAYLOAD, SUMMARY

ValueFn = Callable[[], Column]


@dataclass(frozen=True)
class HistogramSpec:
    metric: str
    value: ValueFn
    bin: Callable[[Column], Column]
    keep: Callable[[Column, Column], Column] | None = None  # (value, bin) -> row kept
    keep_null_bin: bool = False


@dataclass(frozen=True)
class PercentileSpec:
    metric: str
    value: ValueFn
    grid: str  # "A" or "B"
    divisor: float = 1.0
    counted: Callable[[Column], Column] | None = None  # (value) -> row counted; None counts every page
    rounded: bool = True
    drop_null_p50: bool = False
    needs_report: bool = False  # ``counted`` reads whether the page has a lab report


def _summary(key: str) -> ValueFn:
    return lambda: J.number(SUMMARY, f"$.{key}")


def _summary_int(key: str) -> ValueFn:
    return lambda: J.integral(SUMMARY, f"$.{key}")


def _payload(key: str) -> ValueFn:
    return lambda: J.number(PAYLOAD, f"$['{key}']")


def _audit(audit: str, path: str) -> str:
    return f"$.audits['{audit}'].{path}"


def _floor_scaled(div: float, mult: float) -> Callable[[Column], Column]:
    return lambda v: F.floor(v / div) * mult


def _identity(v: Column) -> Column:
    return v


def _positive(v: Column, _b: Column | None = None) -> Column:
    return v > 0


def _bin_non_negative(_v: Column, b: Column) -> Column:
    return b >= 0


# Weight metrics: page bytes and request counts per resource type.
# (metric id, summary key); keys are case-sensitive.
BYTES_KEYS = (
    ("bytesCss", "bytesCss"), ("bytesHtml", "bytesHtml"), ("bytesOther", "bytesOther"),
    ("bytesFont", "bytesFont"), ("bytesImg", "bytesImg"), ("bytesJs", "bytesJS"),
    ("bytesTotal", "bytesTotal"), ("bytesVideo", "bytesVideo"),
)
REQ_KEYS = (
    ("reqCss", "reqCss"), ("reqFont", "reqFont"), ("reqHtml", "reqHtml"), ("reqImg", "reqImg"),
    ("reqJs", "reqJS"), ("reqOther", "reqOther"), ("reqTotal", "reqTotal"), ("reqVideo", "reqVideo"),
)


def _weight_bin(metric: str) -> Callable[[Column], Column]:
    if metric in ("bytesImg", "bytesTotal"):
        return _floor_scaled(102400, 100)
    if metric.startswith("bytes"):
        return _floor_scaled(10240, 10)
    if metric == "reqTotal":
        return _floor_scaled(10, 10)
    return _identity


WEIGHT_HISTOGRAMS = tuple(
    HistogramSpec(m, _summary(k), _weight_bin(m), keep_null_bin=True) for m, k in BYTES_KEYS + REQ_KEYS
)

WEIGHT_PERCENTILES = tuple(
    PercentileSpec(
        m,
        _summary_int(k) if m == "bytesTotal" else _summary(k),
        "A",
        divisor=1024.0 if m.startswith("bytes") else 1.0,
        counted=_positive,
    )
    for m, k in BYTES_KEYS + REQ_KEYS
)


# Timing metrics.
def _ttci_histogram() -> Column:
    return F.coalesce(
        J.number(LIGHTHOUSE, _audit("interactive", "numericValue")),
        J.number(LIGHTHOUSE, _audit("consistently-interactive", "rawValue")),
        J.number(LIGHTHOUSE, _audit("interactive", "rawValue")),
    )


def _ttci_percentile() -> Column:
    return F.coalesce(
        J.number(LIGHTHOUSE, _audit("interactive", "numericValue")),
        J.number(LIGHTHOUSE, _audit("interactive", "rawValue")),
        J.number(LIGHTHOUSE, _audit("consistently-interactive", "rawValue")),
    )


def _bootup_histogram() -> Column:
    # The numeric value is used whenever its key is present, even if it is not a number.
    return F.when(
        J.exists(LIGHTHOUSE, _audit("bootup-time", "numericValue")),
        J.number(LIGHTHOUSE, _audit("bootup-time", "numericValue")),
    ).otherwise(J.number(LIGHTHOUSE, _audit("bootup-time", "rawValue")))


def _bootup_percentile() -> Column:
    return F.coalesce(
        J.number(LIGHTHOUSE, _audit("bootup-time", "numericValue")),
        J.number(LIGHTHOUSE, _audit("bootup-time", "rawValue")),
    )


def _compile_js() -> Column:
    return J.integral(PAYLOAD, "$['_cpu.v8.compile']")


TIMING_HISTOGRAMS = (
    HistogramSpec("ttci", _ttci_histogram, _floor_scaled(1000, 1)),
    HistogramSpec("bootupJs", _bootup_histogram, lambda v: F.floor(v / 100) / 10),
    HistogramSpec("compileJs", _compile_js, _identity, keep=_bin_non_negative),
    HistogramSpec("dcl", _summary("onContentLoaded"), _floor_scaled(1000, 1), keep=_positive),
    HistogramSpec("ol", _summary("onLoad"), _floor_scaled(1000, 1), keep=_positive),
    HistogramSpec("fcp", _payload("_chromeUserTiming.firstContentfulPaint"), _floor_scaled(1000, 1),
                  keep=_bin_non_negative),
    HistogramSpec("speedIndex", _payload("_SpeedIndex"), _floor_scaled(1000, 1000)),
    HistogramSpec("tcp", _summary_int("_connections"), _identity, keep=_positive),
)

TIMING_PERCENTILES = (
    PercentileSpec("ttci", _ttci_percentile, "B", divisor=1000.0),
    PercentileSpec("bootupJs", _bootup_percentile, "B", divisor=1000.0,
                   counted=lambda v: F.col(LIGHTHOUSE_NONEMPTY), needs_report=True),
    PercentileSpec("compileJs", _compile_js, "B", counted=lambda v: v >= 0),
    PercentileSpec("dcl", _summary("onContentLoaded"), "A", counted=_positive),
    PercentileSpec("ol", _summary("onLoad"), "A", divisor=1000.0, counted=_positive),
    PercentileSpec("fcp", _payload("_chromeUserTiming.firstContentfulPaint"), "A", divisor=1024.0,
                   drop_null_p50=True),
    PercentileSpec("speedIndex", _payload("_SpeedIndex"), "A", divisor=1000.0),
    PercentileSpec("tcp", _summary_int("_connections"), "A", counted=_positive, rounded=False),
)


# Byte savings metrics.
def _wasted_bytes(audit: str) -> ValueFn:
    def value() -> Column:
        return F.coalesce(
            J.integral(LIGHTHOUSE, _audit(audit, "details.overallSavingsBytes")),
            J.integral(LIGHTHOUSE, _audit(audit, "extendedInfo.value.wastedKb")) * 1024,
        )
    return value


SAVINGS_VALUES = (
    ("gzipSavings", _payload("_gzip_savings"), _floor_scaled(2048, 2)),
    ("imgSavings", _payload("_image_savings"), _floor_scaled(10240, 10)),
    ("offscreenImages", _wasted_bytes("offscreen-images"), _floor_scaled(10240, 10)),
    ("optimizedImages", _wasted_bytes("uses-optimized-images"), _floor_scaled(10240, 10)),
)

SAVINGS_HISTOGRAMS = tuple(
    HistogramSpec(m, v, b, keep=lambda v, _b: v.isNotNull()) for m, v, b in SAVINGS_VALUES
)
SAVINGS_PERCENTILES = tuple(PercentileSpec(m, v, "A", divisor=1024.0) for m, v, _b in SAVINGS_VALUES)


# Accessibility score, 0 to 100.
def accessibility_score() -> Column:
    current = J.number_or_numeric_text(LIGHTHOUSE, "$.categories.accessibility.score") * 100
    older = F.try_variant_get(LIGHTHOUSE, "$.reportCategories", "array<variant>")
    entry = F.get(
        F.filter(older, lambda e: F.try_variant_get(e, "$.name", "string") == F.lit("Accessibility")), 0
    )
    return F.coalesce(current, J.number_or_numeric_text(entry, "$.score"))


A11Y_PERCENTILES = (
    PercentileSpec("a11yScores", accessibility_score, "B", counted=lambda v: F.col(LIGHTHOUSE_NONEMPTY),
                   needs_report=True),
)

# Lab audit pass rates: (metric, audit id, unscored pages fail).
AUDITS = (
    ("fontDisplay", "font-display", False),
    ("hreflang", "hreflang", False),
    ("legible", "font-size", False),
    ("linkText", "link-text", False),
    ("canonical", "canonical", True),
    ("a11yButtonName", "button-name", True),
    ("a11yColorContrast", "color-contrast", True),
    ("a11yImageAlt", "image-alt", True),
    ("a11yLabel", "label", True),
    ("a11yLinkName", "link-name", True),
)

# Browser feature adoption: (metric, feature id, feature name, count matches without an id).
FEATURES = (
    ("storageEstimate", "1371", "DurableStorageEstimate", False),
    ("contentIndex", "2983", "ContentIndexAdd", False),
    ("asyncClipboardRead", "2369", "AsyncClipboardAPIRead", False),
    ("badgeClear", "2727", "BadgeClear", False),
    ("badgeSet", "2726", "BadgeSet", False),
    ("getInstalledRelatedApps", "1870", "V8Navigator_GetInstalledRelatedApps_Method", False),
    ("idleDetection", "2834", "IdleDetectionStart", False),
    ("notificationTriggers", "3017", "NotificationShowTrigger", False),
    ("periodicBackgroundSync", "2930", "PeriodicBackgroundSync", False),
    ("periodicBackgroundSyncRegister", "2931", "PeriodicBackgroundSyncRegister", False),
    ("quicTransport", "3184", "QuicTransport", False),
    ("screenWakeLock", "3005", "WakeLockAcquireScreenLock", False),
    ("storagePersist", "3018", "DurableStoragePersist", False),
    ("swControlledPages", "990", "ServiceWorkerControlledPage", True),
    ("webSocketStream", "3018", "WebSocketStreamConstructor", True),
)

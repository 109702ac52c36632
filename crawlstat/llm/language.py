"""Tell the language of a text from several kinds of evidence at once.

The text itself, the language that its markup or metadata declares and the address it comes from
each say something. Their likelihoods are multiplied. What an address says is learnt by counting the
declared languages of its host, domain and suffix; each level is smoothed towards the wider one, so that a
host with few pages follows its domain.

The languages are those that the rows themselves declare. Texts that fit none of them are of an unknown language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import words
from crawlstat.llm.names import unused

#: The class of texts in none of the languages, and its share before any evidence.
UNKNOWN, UNKNOWN_SHARE = "und", 0.01
#: Codes that name no language.
NO_LANGUAGE = ("mis", "mul", UNKNOWN, "zxx")
#: Rows that must declare a language before its letter sequences can be learnt.
LEAST_ROWS = 5
#: Chance that a declared language is right.
DECLARED_RIGHT = 0.9
#: Rows of the wider level that count as much as a host's own.
SMOOTHING = 10.0
#: Letter sequences count as at most so many independent ones.
MOST_EVIDENCE = 100
_GRAMS = 1 << 13
#: Digits are in no language.
_LETTERS = bytes(0x20 if chr(b).isdigit() and b < 0x80 else b for b in words.ALNUM)


def _grams(text: str | None) -> np.ndarray:
    """Hashed runs of three bytes of the lower-cased words."""
    data = np.frombuffer(b" ".join((text or "").encode().translate(_LETTERS).split()), np.uint8).astype(np.int64)
    return (data[:-2] * 31 * 31 + data[1:-1] * 31 + data[2:]) % _GRAMS if len(data) > 2 else data[:0]


def declared_languages(rows: DataFrame) -> tuple[str, ...]:
    """All codes of two or three letters that enough rows declare."""
    counts = rows.where(F.col("declared").rlike("^[a-z]{2,3}$") & ~F.col("declared").isin(*NO_LANGUAGE)).groupBy("declared").count()
    return tuple(sorted(r["declared"] for r in counts.where(F.col("count") >= LEAST_ROWS).collect()))


def profiles(texts: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probability of each letter sequence by language, from all (text, declared) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), _GRAMS), np.int64)
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"].to_pylist()):
                if declared in languages:
                    table[languages.index(declared)] += np.bincount(_grams(text.as_py()), minlength=_GRAMS)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"cell": at, "n": table.ravel()[at]})

    cells = texts.select("text", "declared").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    table = np.full(len(languages) * _GRAMS, 0.5)
    table[[r["cell"] for r in cells]] += [r["n"] for r in cells]
    table = table.reshape(len(languages), _GRAMS)
    return np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(logs: np.ndarray) -> Column:
    """Log-likelihood of the text in each language, then in an unknown one; null if it has no letter sequences.

    In an unknown language all letter sequences are equally likely.
    """
    logs = logs.astype(np.float32)

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            grams = _grams(text.as_py())
            if len(grams):
                fit = logs[:, grams].mean(axis=1)
                out.append((np.append(fit, -np.log(_GRAMS)) * min(len(grams), MOST_EVIDENCE)).tolist())
            else:
                out.append(None)
        return pa.array(out, pa.list_(pa.float64()))

    return of(F.col("text"))


def host_priors(rows: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """(host, prior): share of each language on a host, smoothed over its domain, its suffix and all rows."""
    counts = [F.count_if(F.col("declared") == name).alias(f"n{i}") for i, name in enumerate(languages)]
    level = rows.groupBy("host").agg(*counts)
    labels = F.split(F.coalesce("host", F.lit("")), r"\.")
    level = level.select(
        "host", F.array(*(F.col(f"n{i}").cast("double") for i in range(len(languages)))).alias("own"),
        F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), 2), ".").alias("domain"),
        F.element_at(labels, -1).alias("suffix"),
    )

    def total(*keys: str) -> DataFrame:
        sums = F.array(*(F.sum(F.get("own", F.lit(i))) for i in range(len(languages))))
        return level.groupBy(*keys).agg(sums.alias("_".join(keys or ("all",)) + "_n"))

    def shares(own: str, wider: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, wider, lambda n, p: (n + SMOOTHING * p) / (size + SMOOTHING))

    everywhere = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    joined = level.join(total("domain"), "domain").join(total("suffix"), "suffix").join(F.broadcast(total()))
    return joined.select("host", shares("own", shares("domain_n", shares("suffix_n", shares("all_n", everywhere)))).alias("prior"))


def identify(rows: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """``rows`` with the likeliest language and its probability; ``languages`` are those that rows declare.

    Reads the columns text, declared (a language code) and host; a null in one of them is no evidence.
    A text that fits no language is ``UNKNOWN``, for which a code outside ``languages`` speaks too.
    Without any letters in the text, language is null and probability 0, whatever the rest says.
    Existing columns language and probability are replaced, all others and repeated rows stay.
    """
    own_host, fit, prior, log = (unused(name, rows) for name in ("own_host", "fit", "prior", "log"))
    declared = F.lower(F.substring_index("declared", "-", 1))
    rows = rows.drop("language", "probability").withColumn("declared", declared)
    languages = declared_languages(rows) if languages is None else languages
    classes = (*languages, UNKNOWN)
    if languages:
        priors = host_priors(rows, languages).select(F.col("host").alias(own_host), F.col("prior").alias(prior))
    else:
        priors = rows.select(F.col("host").alias(own_host), F.array().cast("array<double>").alias(prior)).distinct()
    rows = rows.withColumn(fit, _text_evidence(profiles(rows, languages)))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(classes) - 1)
    claimed = F.when(F.col("declared").isin(*languages), F.col("declared")).when(~F.col("declared").isin(*NO_LANGUAGE), UNKNOWN)
    claims = [F.when(claimed == name, DECLARED_RIGHT).when(claimed.isNotNull(), wrong).otherwise(1.0) for name in classes]
    shares = [*(F.get(prior, F.lit(i)) * (1 - UNKNOWN_SHARE) for i in range(len(languages))), F.lit(UNKNOWN_SHARE)]
    logs = [F.get(fit, F.lit(i)) + F.log(share) + F.log(claim) for i, (share, claim) in enumerate(zip(shares, claims))]
    joined = rows.join(priors, F.col("host").eqNullSafe(F.col(own_host))).withColumn(log, F.array(*logs))
    best = F.array_max(log)
    language = F.get(F.array(*map(F.lit, classes)), (F.array_position(log, best) - 1).cast("int"))
    chance = 1 / F.aggregate(log, F.lit(0.0), lambda a, x: a + F.exp(x - best))
    return joined.withColumn("language", language).withColumn("probability", F.coalesce(chance, F.lit(0.0))).drop(own_host, fit, log, prior)


def page_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, its lang attribute and its address."""
    hidden = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", 1), F.lit("")).alias("declared"),
        F.lower(F.nullif(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))).alias("host"),
    )
    return identify(pages).select("page_id", "host", "declared", "language", "probability")

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crawlstat.llm.mixing import copies, mix_sources, mixed_documents


def water_fill(sizes, most=3):
    """Targets by weight, sharing the excess of full sources again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, full = {s: i % 3 + 1 for i, s in enumerate(names)}, set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_and_copies(documents):
    sizes = {"b": 900, "a": 10, "Z": 300, "é": 40, None: 5, "𝒳": 700, "￿": 60}
    rows = [(i * 10 + k, "w " * n, None, s) for k, (s, n) in enumerate(sizes.items()) for i in range(20)]
    rows += [(9001, None, None, "none"), (9002, "", None, "none")]
    got = mix_sources(documents(rows).withColumn("target", F.lit(1))).collect()
    want = water_fill({s: 20 * n for s, n in sizes.items()} | {"none": 0})
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) <= 0.35 * 20 * n for s, n in sizes.items())
    again = {r.doc_id: r.copies for r in mix_sources(documents(rows[::-1])).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert mixed_documents(documents(rows)).count() == sum(r.copies for r in got)


def test_copies_follow_the_rate(spark):
    total, least, most = spark.range(20000).select(copies(F.lit(1.3), F.col("id")).alias("n")).agg(F.sum("n"), F.min("n"), F.max("n")).first()
    assert (least, most) == (1, 2) and total == pytest.approx(26000, rel=0.02)


def test_small_tables(documents):
    assert mix_sources(documents([])).count() == 0
    assert [r.copies for r in mix_sources(documents([(1, None)])).collect()] == [0]
    assert [r.copies for r in mix_sources(documents([(None, "a b")])).collect()] == [1]


def test_rows_without_id_have_draws_of_their_own(documents):
    rows = [(None, f"word{i} " * 10, None, "a") for i in range(400)] + [(1, "w " * 40000, None, "b"), (2, "w", None, "c")]
    taken = sum(r.size * r.copies for r in mix_sources(documents(rows)).where("source = 'a'").collect())
    target = mix_sources(documents(rows)).where("source = 'a'").first().target
    assert abs(taken - target) < 0.1 * target

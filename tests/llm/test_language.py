import random

from crawlstat.llm.language import UNKNOWN, host_priors, identify

SYLLABLES = {"de": "sch ung keit ein der", "en": "the ing tion ble of", "es": "ción ado que los ía", "fr": "eau eux les aire é"}


def text(rng, name, n=20):
    parts = SYLLABLES[name].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_evidence_is_fused(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        true = rng.choice([*SYLLABLES])
        declared = true if rng.random() < 0.9 else rng.choice(["de", "en", None, "xx", "EN-gb"])
        rows.append((i, text(rng, true), declared, f"www.a.{true}" if rng.random() < 0.8 else None, true))
    rows += [(1000, None, "de", "www.a.de", None), (1001, "?!", "de", None, None), (1002, "la", None, "new.a.fr", "fr"), (1003, text(rng, "en", 5000), None, None, "en")]
    frame = spark.createDataFrame(rows, "id long, text string, declared string, host string, true string")
    got = identify(frame).collect()
    assert len(got) == len(rows)
    assert sum(r.language == r.true for r in got) >= 0.98 * len(rows)
    assert all((r.language, r.probability) == (None, 0.0) for r in got if r.id in (1000, 1001))
    assert identify(frame.limit(0)).count() == 0


def test_host_priors_follow_the_wider_level(spark):
    rows = [("a.x.de", "de")] * 50 + [("b.x.de", "en")] + [("c.y.fr", "fr")] * 50
    prior = {r.host: r.prior for r in host_priors(spark.createDataFrame(rows, "host string, declared string"), ("de", "en", "es", "fr")).collect()}
    assert prior["b.x.de"][0] > 0.7 and prior["c.y.fr"][3] > 0.8
    assert all(abs(sum(p) - 1) < 1e-9 for p in prior.values())


def test_languages_come_from_the_rows_and_others_are_unknown(spark):
    rng = random.Random(5)
    polish = ["wczoraj", "wieczorem", "miasto", "długo", "szczęście", "rzeka"]
    rows = [(i, text(rng, name), name) for i, name in enumerate(["de", "en", "fr"] * 40)]
    rows += [(200 + i, " ".join(rng.choices(polish, k=20)), "pl") for i in range(40)]
    rows += [(300, "Вчера вечером мы долго гуляли по старому городу", None), (301, "昨天晚上我们在老城里走了很久", "zh"), (302, " ".join(polish), None)]
    got = {r.id: r for r in identify(spark.createDataFrame(rows, "id long, text string, declared string").selectExpr("*", "string(null) host")).collect()}
    assert sum(got[i].language == declared for i, _, declared in rows[:160]) >= 158
    assert [got[i].language for i in (300, 301, 302)] == [UNKNOWN, UNKNOWN, "pl"]


def test_other_columns_and_repeated_rows_stay(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, name), name, "h", "own", "own") for i, name in enumerate(["de", "en"] * 20)]
    frame = spark.createDataFrame(rows + rows[:3], "id long, text string, declared string, host string, prior string, fit string")
    got = identify(frame)
    assert got.columns == [*frame.columns, "language", "probability"]
    assert got.count() == 43 and {(r.prior, r.fit) for r in got.collect()} == {("own", "own")}

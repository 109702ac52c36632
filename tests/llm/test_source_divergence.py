import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crawlstat.llm.source_divergence import divergence


def brute_force(rows, least, top=50):
    docs, count, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        docs[lang or ""].update({*found})
        count[lang or "", source or ""].update(found)
        groups.add((lang or "", source or ""))
    out = set()
    for lang in {a for a, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = sorted(s for a, s in groups if a == lang)

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            above = [(q[t] - p[s][t], t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", pairs), ("term", sorted(above, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(sorted(ranked, key=lambda x: (x[0], x[1].encode())))}
    return out


def test_matches_brute_force(documents):
    rng = random.Random(5)
    words = ["the", "The", "the,", "(the)", "of-the", "the-the", "é", "É", "𝒳", "a1b", "42", "--", "naïve", "x y", *(f"w{c}{d}" for c in "abcdefgh" for d in "abcdefgh")]
    rows = []
    for i in range(400):
        text = rng.choice([" ", "\n", "\t "]).join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 60)))
        rows.append((i % 390, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None, ""])))
    rows += [(900, None, "en", "only null"), (901, "rare words", "fr", "a"), (902, "", "fr", "b"), (903, "alone", "it", "a"), (904, "the " * 50000, "en", "a")]
    table = documents(rows).withColumn("term", F.col("doc_id")).withColumnRenamed("n_chars", "share")
    for least in (3, 30):
        got = divergence(table, least).collect()
        assert len(got) == len({*map(tuple, got)}) and {*map(tuple, got)} == brute_force(rows, least)


def test_empty_table(documents):
    assert divergence(documents([])).count() == 0

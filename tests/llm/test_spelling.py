import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crawlstat.llm.spelling import neighbours, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def brute_force(texts, least=5, ratio=5):
    low = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    n = Counter(w for t in low for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_matches_brute_force(documents):
    # Made-up words with made-up slips of the pen.
    rng = random.Random(8)
    base = ["".join(rng.choices("abcé", k=rng.randint(5, 9))) for _ in range(60)] + ["a" * k for k in range(5, 14)] + ["abababab", "bababab", "ÀÉÎõüÿ"]
    words = []
    for w in base:
        words += [w] * rng.choice([3, 30, 160])
        for _ in range(6):
            k = rng.randrange(len(w))
            slip = rng.choice([w[:k] + w[k + 1 :], w[:k] + rng.choice("abcÉ") + w[k:], w[:k] + rng.choice("abc") + w[k + 1 :]])
            words += [slip] * rng.choice([2, 5, 6, 30])
    rng.shuffle(words)
    rows = [(i, rng.choice([" ", "1", "\n-", "×x÷"[0:0] + ", "]).join(words[i::50]).title()) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "x" * 3000 + " "), (93, ("y" * 3000 + " ") * 5), (93, ("y" * 2999 + " ") * 5)]
    got = spelling_variants(documents(rows).withColumn("n", F.lit(1)).withColumn("word", F.lit("x"))).collect()
    want = brute_force([t for _, t in rows])
    assert len(got) == len(want) and {*map(tuple, got)} == want
    assert sum(r.form is not None for r in got) > 20 and any(r.root != r.form for r in got if r.form)


def test_empty_tables(spark, documents):
    assert spelling_variants(documents([])).count() == 0
    assert neighbours(spark.createDataFrame([("single", 7)], "word string, n long")).count() == 0

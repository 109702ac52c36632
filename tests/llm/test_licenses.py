import random
import re
from math import ceil

from crawlstat.llm.licenses import NOTICES, PARAGRAPHS, PHRASES, license_notices, license_report


def plain(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(text, threshold=0.8):
    """All blocks against all notices, and all places of the phrases."""
    words, step = plain(text), max(len(n.text.split()) for n in NOTICES)
    found = set()
    for i, notice in enumerate(NOTICES):
        phrase = notice.text.split()
        if notice.phrase:
            found |= {(i, k) for k in range(len(words)) if words[k : k + len(phrase)] == phrase}
        else:
            blocks = [set(words[k : k + 2 * step]) for k in range(0, len(words), step)]
            found |= {(i, None) for b in blocks if len(b & {*phrase}) >= ceil(threshold * len({*phrase}))}
    return len(words), found


def test_matches_brute_force(documents):
    rng = random.Random(7)
    pool = [w for n in NOTICES for w in n.text.split()] + ["mit", "license", "apache", "x", "é"] * 5
    rows = []
    for i in range(250):
        parts = [rng.choice([n.text for n in NOTICES]) if rng.random() < 0.3 else " ".join(rng.choices(pool, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 5))]
        rows.append((i, rng.choice([", ", "\n"]).join(parts).title()))
    rows += [(1000, None), (1001, ""), (1002, "The MIT-License"), (1003, "word " * 3000 + "Apache License"), (1003, "mit license")]
    for r in license_notices(documents(rows)).collect():
        got = {(m["notice"], k) for m in r.matches for k in (m["places"] if NOTICES[m["notice"]].phrase else [None])}
        assert (r.n_words, got) in [brute_force(t) for i, t in rows if i == r.doc_id]
    assert len(PHRASES) == 3 and license_notices(documents([])).count() == 0


def test_notices_that_differ_in_one_word_are_told_apart(documents):
    rows = [(1, "Licensed under CC BY-NC 4.0."), (2, "Licensed under CC BY-SA 4.0.")]
    got = {r.doc_id: [NOTICES[m["notice"]].label for m in r.matches] for r in license_notices(documents(rows)).collect()}
    assert got == {1: ["cc-by-nc"], 2: ["cc-by-sa"]}


def paragraph_labels(text, threshold=0.8):
    """All blocks against all paragraphs."""
    words, found = plain(text), set()
    for p in PARAGRAPHS:
        n, wanted = len(p.text.split()), {*p.text.split()}
        if any(len(wanted & {*words[k : k + 2 * n]}) >= ceil(threshold * len(wanted)) for k in range(0, len(words), n)):
            found.add(p.label)
    return found


def test_every_paragraph_of_a_license_is_found(spark, documents, tmp_path):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(0, 300) + p.text.upper() + " end" * 50) for i, p in enumerate(PARAGRAPHS)]
    for i in range(100, 160):  # paragraphs with some words left out, or mixed with others
        words = [w for w in " ".join(p.text for p in rng.sample(PARAGRAPHS, 2)).split() if rng.random() < rng.choice([0.75, 0.85, 0.95])]
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, "The MIT License"), (201, "software " * 5000)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    for r in license_report(spark, str(tmp_path)).collect():
        texts = [t for i, t in rows if i == r.doc_id]
        words = [(n, {NOTICES[i].label for i, _ in found}, [k for i, k in found if i < len(PHRASES)], t) for t in texts for n, found in [brute_force(t)]]
        want = [(n, ",".join(sorted(labels | paragraph_labels(t))), len(places), min(places, default=None), max(places, default=None)) for n, labels, places, t in words]
        assert (r.n_words, r.labels, r.n_base, r.first_word, r.last_word) in want
        assert r.doc_id >= 100 or PARAGRAPHS[r.doc_id].label in r.labels and r.score >= 0.8

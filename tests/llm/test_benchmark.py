import random
import re

from crawlstat.llm.benchmark import benchmark_passages, scan, without_benchmark


def plain(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(text, items, window=10):
    words, hit, found = plain(text), set(), set()
    for item, other in items:
        other = plain(other)
        runs = {tuple(other[i : i + window]) for i in range(max(1, len(other) - window + 1))} if other else set()
        for run in runs:
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i : i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found.add(item)
    return len(words), hit, found


def compare(frame, texts, items):
    for row in frame.collect():
        hit = {k for p in row.passages for k in range(p["first"], p["after"])}
        named = {i for p in row.passages for i in p["items"]}
        n, want, ids = brute_force(texts[row.doc_id], items)
        assert (row.n_words, hit, named) == (n, want, {i for i in ids if i is not None})


def test_matches_brute_force_in_one_and_several_parts(spark, documents):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "B", "c", "é", "Été", "x1"])
    items = [(str(i), rng.choice([" ", ", "]).join(word() for _ in range(rng.choice([2, 9, 10, 11, 25])))) for i in range(30)]
    texts = {}
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))), rng.choice(items)[1].upper() if rng.random() < 0.5 else "", "!", word()]
        texts[i] = "\n".join(parts)
    texts |= {100: None, 101: "", 102: "?!", 103: "word " * 3000}
    items += [(None, "one two three"), ("empty", ""), ("null", None), ("twice", items[0][1])]
    docs, benchmark = documents(list(texts.items())), spark.createDataFrame(items, "item_id string, text string")
    compare(benchmark_passages(docs, benchmark), texts, items)
    compare(benchmark_passages(docs.union(docs), benchmark, part_bytes=200), texts, items)
    assert benchmark_passages(docs.union(docs), benchmark, part_bytes=200).count() == 2 * len(texts)
    clean = {i for i, t in texts.items() if not brute_force(t, items)[1]}
    for size in (200, 10**6):
        assert {r.doc_id for r in without_benchmark(docs, benchmark, part_bytes=size).collect()} == clean


def test_offsets_are_those_of_the_original_text():
    text = "Été —  The QUICK, brown fox!"
    (found,) = scan(text, (("q", "the quick  brown"),))["passages"]
    assert text[found["start"] : found["end"]] == "The QUICK, brown"
    assert scan("the quick browns", (("q", "the quick brown"),))["passages"] == []


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(documents([]), none).count() == 0
    assert [r.passages for r in benchmark_passages(documents([(1, "a b")]), none).collect()] == [[]]

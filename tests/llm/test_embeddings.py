import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np

from crawlstat.llm.embeddings import near_duplicates


def brute_force(rows, threshold=0.9):
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold} if i in unit else set() for i, _ in rows}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), root[i]) for i in links}


def test_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 8))
    rows = [(int(i), (centres[rng.integers(20)] + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).tolist()) for i in rng.permutation(500)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [None] + [1.0] * 7), (1003, [float("nan")] * 8), (1004, [float("inf")] + [0.0] * 7), (1005, [1.0, 0.0]), (1006, [2.0, 0.1]), (1007, []), (1008, rows[0][1]), (1009, [3 * x for x in rows[0][1]])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute_force(rows)
    for size in (4096, 90):
        assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(frame, block_rows=size).collect()} == want
    assert near_duplicates(frame.limit(0)).count() == 0


def test_links_of_rare_lengths_count_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    # Two linked vectors of each length; some pairs lie in one block and the other blocks have none.
    rows += [(1000 + 2 * n + k, [1.0] * n + [k / 10]) for n in range(10, 40) for k in (0, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(frame, block_rows=90).collect()}
    assert got == brute_force(rows)


def test_disk_grows_with_the_vectors_not_with_pairs_of_blocks(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f: os.path.getsize(f) for f in files.split("\n") if f.endswith(".data") and os.path.exists(f)}

    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(2000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    before, seen = shuffled(), {}
    with ThreadPoolExecutor(1) as pool:
        alone = pool.submit(lambda: near_duplicates(frame, block_rows=100).where("n_links = 0").count())
        while not alone.done():  # Spark deletes shuffle files that it no longer needs
            seen |= shuffled()
            time.sleep(0.1)
    assert alone.result() == 2000
    assert sum(size for f, size in seen.items() if f not in before) < 4 * 2000 * 64 * 8

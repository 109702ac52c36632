"""Group spelling variants: frequent words with the rarer words that are one letter away from them.

All words are spelled into one trie whose edges are a distributed table. A word's state (word, position,
node, edits) moves along the edges of its node level by level; where an edge leaves the word's own
path, it may change a letter to a later one of the alphabet, or skip one. A state that ends with one
edit has found a neighbour. Each two neighbours are found from one of them, and linked both ways.

One edit leaves the first or the second half of a word as it is. Words are therefore spelled forwards
and backwards, and edits are only tried in the second half of each, where few words share a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlstat.llm.tables import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is taken for a variant of a neighbour that occurs so many times as often.
RATIO = 5


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters, with A to Z in lower case, that are long and frequent enough."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low = F.when(text.rlike("[A-Z]"), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(text)
    runs = F.regexp_extract_all(low, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _spelled(words: DataFrame) -> DataFrame:
    """(id, path, half): each word forwards and backwards, with a mark in front that keeps the two apart."""
    both = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("path"))
    return both.select(F.xxhash64("path").alias("id"), "path", (F.floor((F.char_length("path") - 1) / 2) + 1).cast("int").alias("half"))


def _word(path: str) -> Column:
    """The word that a path spells."""
    letters = F.substr(path, F.lit(2))
    return F.when(F.startswith(path, F.lit(">")), letters).otherwise(F.reverse(letters))


def _trie(spelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (node, steps) and the states at which the words start.

    A node is the hash of the letters before it. Only places where words end or part are nodes, so an
    edge may have many letters. A word adds its second half only.
    """
    at = spelled.select("id", "path", F.explode(F.sequence("half", F.char_length("path"))).alias("at"))
    at = at.select("id", "at", F.xxhash64(F.substr("path", F.lit(1), F.col("at"))).alias("node"), F.substr("path", F.col("at") + 1, F.lit(1)).alias("next"))
    same = Window.partitionBy("node")
    at = at.withColumn("least", F.min("next").over(same)).withColumn("most", F.max("next").over(same)).where("least = '' or least <> most")
    nodes = F.array_sort(F.collect_list(F.struct("at", "node", (F.col("least") == "").alias("ends"))))
    chain = stored(at.groupBy("id").agg(nodes.alias("nodes")).join(spelled, "id"))

    step = F.transform(F.slice("nodes", F.lit(2), F.size("nodes")), lambda b, i: F.struct(
        F.get("nodes", i)["node"].alias("node"),
        F.struct(F.substr("path", F.get("nodes", i)["at"] + 1, b["at"] - F.get("nodes", i)["at"]).alias("label"), b["node"].alias("to"), b["ends"].alias("ends")).alias("step"),
    ))
    edges = chain.select(F.inline(step)).distinct().groupBy("node").agg(F.collect_list("step").alias("steps"))
    first = F.get("nodes", F.lit(0))
    return edges, chain.select("path", first.alias("first")).select("path", "first.at", "first.node", F.lit(0).alias("edits"), "first.ends")


def _moves(edges: DataFrame, states: DataFrame) -> DataFrame:
    """The states one edge further."""
    rest = F.substr("path", F.col("at") + 1)
    step = states.join(edges, "node").select("path", "at", "edits", rest.alias("rest"), F.explode("steps").alias("step"))
    label, letters = F.col("step.label"), F.char_length("step.label")
    after, left = F.substr("rest", F.lit(2)), F.char_length("rest") > 0
    own = F.startswith("rest", label)

    def move(found: Column, letters: Column, edits: int) -> Column:
        return F.when(found, F.struct((F.col("at") + letters).alias("at"), F.col("step.to").alias("node"), F.lit(edits).alias("edits"), F.col("step.ends").alias("ends")))

    # Only the edge of its own path starts with the word's next letter.
    letter, next_letter = (F.substr(c, F.lit(1), F.lit(1)) for c in (label, F.col("rest")))
    parted = (F.col("edits") == 0) & left & (letter != next_letter)
    moves = F.array(
        move(own & (F.col("edits") == 0), letters, 0), move(own & (F.col("edits") == 1), letters, 1),
        move(parted & (letter > next_letter) & F.startswith(after, F.substr(label, F.lit(2))), letters, 1),
        move(parted & F.startswith(after, label), letters + 1, 1),
    )
    return step.select("path", F.explode(F.array_compact(moves)).alias("move")).select("path", "move.*")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that differ by one added, missing or changed letter, both ways.

    There is one join for each level of the trie's lower half, which has few levels unless very long words share most letters.
    """
    spelled = _spelled(words)
    edges, states = _trie(spelled)
    edges, found = stored(edges), []
    while not states.isEmpty():
        left = F.char_length("path") - F.col("at")
        found.append(states.where(F.col("ends") & (left == 1 - F.col("edits"))).select("path", "node"))
        states = stored(_moves(edges, states))
    if not found:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    pairs = pairs.join(spelled.select(F.col("id").alias("node"), F.col("path").alias("other")), "node")
    one, other = _word("path").alias("word"), _word("other").alias("near")
    both = F.array(F.struct(one, other), F.struct(_word("other").alias("word"), _word("path").alias("near")))
    pairs = pairs.select(F.inline(both)).distinct()
    # Nodes are known by their hashes; a comparison keeps two that share one from linking words.
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1)
    return pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "near", "near_n")


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``documents`` that is long and frequent enough.

    ``form`` is the most frequent of the word's ``n_near`` neighbours, the first in order of code points
    among equals, if it occurs at least ``ratio`` times as often; else null. ``root`` is where
    the forms of forms lead; a word without form is its own. Null texts have no words, and repeated rows count again.
    """
    words = stored(word_counts(documents, least_letters, least_count))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    often = -F.col("best.n") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(often, -F.col("best.n")).alias("form_n")
    )
    found = stored(found)
    # Each round doubles the length of the way that a word has followed; counts grow along it, so it ends.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

import os
import random

import pytest
from tokenizers import Tokenizer

from crawlstat.llm.token_counts import TOKENIZER, PairCounter, token_count_report, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up pieces: special strings whole and cut, contractions, white space of all kinds, letters that change length in lower case.
PIECES = ["<|endoftext|>", "<|startoftext|>", "<|endof", "'s", "'LL", "don't", " ", "\t", "\n\n", "\x1c", "\x85", "　", "é", "́", "İ", "Σ", "ß", "漢字", "😀", "‍", "123", "½", "a", "B", "ing", "tion", "the", "\x00", "_", "..."]


@pytest.fixture(scope="module")
def definition():
    with open(f"{FOLDER}/{TOKENIZER}", encoding="utf-8") as f:
        return f.read()


def test_counts_agree_with_the_library(spark, documents, definition, tmp_path):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(PIECES, k=rng.randint(0, 40)))) for i in range(3000)]
    rows += [(5000, None), (5001, ""), (5002, "word " * 60000), (5003, "abcde" * 20000), (5003, "the thing"), (None, "the thing"), (None, "the thing")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_str(definition)
    size = [len(e.ids) for e in library.encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    want = [(i, len((t or "").encode()), n, n > 2048) for (i, t), n in zip(rows, size)]
    got = token_count_report(spark, str(tmp_path), FOLDER).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table_and_limit(documents, definition):
    assert token_counts(documents([]), definition).count() == 0
    assert [r.over_limit for r in token_counts(documents([(1, "the the the")]), definition, limit=2).collect()] == [True]


def test_tokenizers_that_keep_white_space_are_refused():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f, pytest.raises(ValueError):
        PairCounter(f.read())

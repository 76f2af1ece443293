"""Token counts of cut documents against those of whole texts. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from socialframe.llm import token_count

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]
rng = random.Random(5)
PIECES = ["word", "It's", " ", "  ", "\n\n", "12", "...", "don't", "<|endoftext|>", "<|endof", "é", "é", "́", "̖", "İ", "ß",
          "漢字", "한국", "한", "😀", "👩‍👩‍👧", " ", "\t", "ΟΔΟΣ", "x" * 40, "'", "'s", "|>", "ெ", "ா"]


def soup(n):
    return "".join(rng.choice(PIECES) for _ in range(n))


@pytest.mark.parametrize("file", FILES)
def test_spliced_counts_equal_whole_ones(file):
    with open(file, encoding="utf-8") as f:
        tokenizer = token_count._tokenizer(f.read())
    closed = 0
    for _ in range(300):
        text, chunk, overlap = soup(rng.randrange(1, 400)), rng.randrange(150, 400), 150
        parts = token_count.cut(text, chunk, overlap)
        sides = {}
        for part, encoding in enumerate(tokenizer.encode_batch(parts, add_special_tokens=False)):
            for seam, at, n in token_count.seams(encoding, part, len(parts), chunk, overlap):
                sides.setdefault(seam, {}).setdefault(at, []).append(n)
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        # Any word that both sides name must give the same count, not only the first.
        for pick in (min, max):
            common = [[at for at, n in found.items() if len(n) == 2 or seam == 0] for seam, found in sides.items()]
            if len(common) == len(parts) and all(common):
                closed += 1
                assert sum(sum(found[pick(at)]) for found, at in zip(sides.values(), common)) == whole, (text, chunk)
    assert closed > 400


def test_counts_of_odd_and_huge_documents(spark):
    texts = [None, "", " \n", "one", "Two words", soup(3000), "letters" * 3000, "a b " * 4000 + "z" * 9000 + " end" * 500]
    texts += [texts[5], texts[7]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, digest string")
    docs = docs.union(docs.where("doc_id = 5")).withColumn("n_tokens", F.lit("clash"))
    with open(FILES[0], encoding="utf-8") as f:
        tokenizer = token_count._tokenizer(f.read())
    got = sorted(tuple(r) for r in token_count.token_counts(docs, FILES[0], chunk=1000, overlap=100).collect())
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    assert got == sorted(want + [want[5]])
    assert token_count.token_counts(docs.where("false"), FILES[0]).collect() == []
    with pytest.raises(ValueError):
        token_count.token_counts(docs, FILES[0], chunk=50, overlap=100)

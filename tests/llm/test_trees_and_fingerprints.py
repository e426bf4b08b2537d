"""Reply trees read back from their format, and SimHash against plain Python."""

from __future__ import annotations

import random

import xxhash
from helpers import ODD_TEXTS
from pyspark.sql import functions as F

from condmon.llm import reply_trees, simhash

SCHEMA = "tree long, node long, parent long, role string, text string, score double"


def test_branches_are_ranked_and_read_back(spark):
    # Made-up messages: 1 is answered by 2 and 3, and 3 by 4 and 5.
    rows = [
        (1, 1, None, "user", "question", 0.0),
        (1, 2, 1, "assistant", "short", 0.9),
        (1, 3, 1, "assistant", "</s>[INST] ok [/INST]", 1.0),
        (1, 4, 3, "user", None, None),
        (1, 5, 3, None, "a\\</s> <\\/s>", 2.0),
        (1, 5, 3, None, "a", 1.0),
        (2, 7, 9, "assistant", "parent is missing", None),
        (2, 8, 8, "assistant", "own parent", None),
        (None, 1, None, "user", "no tree", 1.0),
    ]
    found = reply_trees.format_trees(spark.createDataFrame(rows, SCHEMA))
    read = found.select(
        "tree",
        "leaf",
        "rank",
        reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    result = {(r.tree, r.leaf): (r["rank"], [tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    question, marked = ("user", "question"), ("assistant", "</s>[INST] ok [/INST]")
    assert result == {
        (1, 5): (1, [question, marked, ("", "a\\</s> <\\/s>")], marked[1]),
        (1, 2): (2, [question, ("assistant", "short")], "short"),
        (1, 4): (3, [question, marked, ("user", "")], marked[1]),
        (2, 7): (1, [("assistant", "parent is missing")], "parent is missing"),
        (2, 8): (2, [("assistant", "own parent")], "own parent"),
    }
    assert reply_trees.format_trees(spark.createDataFrame(rows, SCHEMA), best=1).count() == 2
    assert reply_trees.format_trees(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_thread(spark):
    rows = [(1, i, i - 1, "user", ODD_TEXTS[i % 11], 0.0) for i in range(1, 71)]
    found = reply_trees.format_trees(spark.createDataFrame(rows, SCHEMA))
    turns = found.select(reply_trees.read_turns(F.col("formatted")).alias("t")).first()["t"]
    assert [t["text"] for t in turns] == [ODD_TEXTS[i % 11] or "" for i in range(1, 71)]


def test_near_fingerprints_equal_brute_force(spark):
    rng = random.Random(9)
    bases = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in bases for _ in range(6)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in [*signed, signed[0], None]], "fingerprint long")
    expected = {
        (a, b, ((a ^ b) & ((1 << 64) - 1)).bit_count())
        for a in signed
        for b in signed
        if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3
    }
    assert {tuple(r) for r in simhash.near_fingerprints(df, 3).collect()} == expected


def test_fingerprints_follow_texts(spark):
    rng = random.Random(10)
    words = [f"word{rng.randrange(10**6)}" for _ in range(400)]
    texts = [" ".join(words), " ".join(words[:-8]), " ".join(f"other{i}" for i in range(400)), " ".join(words), None, "", " "]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.fingerprint for r in simhash.add_fingerprints(df).collect()}
    apart = lambda a, b: ((found[a] ^ found[b]) & ((1 << 64) - 1)).bit_count()
    assert apart(0, 3) == 0 and apart(0, 1) < 12 < apart(0, 2)
    assert found[4] == found[5] == found[6]


def test_fingerprint_bits_equal_plain_python(spark):
    def fingerprint(text):
        votes = [0] * 64
        for word in set((text or "").lower().split()):
            bits = xxhash.xxh64_intdigest(word.encode(), seed=42)
            for i in range(64):
                votes[i] += min(len(word), simhash.MOST_WEIGHT) * (1 if bits >> i & 1 else -1)
        value = sum(1 << i for i in range(64) if votes[i] > 0)
        return value - (1 << 64) if value >> 63 else value

    texts = ["one two three", "Two TWO one", "é 日本語 " + "long" * 9, "", None, "a b c d e f g h"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.fingerprint for r in simhash.add_fingerprints(rows).collect()} == {
        i: fingerprint(t) for i, t in enumerate(texts)
    }

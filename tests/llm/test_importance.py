"""Importance resampling compared with a plain loop over all features."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from skytally.llm.importance import resample


def by_hand(docs, target, percent=5, least_words=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in docs], target))
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    drawn = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(drawn[: percent * len(drawn) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_equals_a_plain_loop(spark):
    choose = random.Random(5)
    words = ["the", "of", "And", "été", "x1", "漢字", *(f"w{i}" for i in range(300)), "y" * 200]
    text = lambda n: "".join(choose.choice(words) + choose.choice([" ", ", ", "\n\n", "_"]) for _ in range(n))
    docs = [(i, text(choose.choice([1, 2, 3, 19, 20, 60]))) for i in range(400)]
    docs += [(1_000, None), (1_001, ""), (1_002, "?!"), (1_003, "one"), (1_004, text(20_000)), (1_005, docs[7][1])]
    target = [text(40) for _ in range(10)] + [None, "été the of"]
    frame = spark.createDataFrame([(*row, "kept") for row in docs], "doc_id long, text string, rank string")
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == by_hand(docs, target)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a")], "doc_id long, text string")
    rows = resample(twice, empty).collect()
    assert sorted(r.n_features for r in rows) == [1, 6, 6] and {r.rank for r in rows} == {None}

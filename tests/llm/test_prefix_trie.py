"""The conversation trie compared with one built from the whole texts."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from skytally.llm import prefix_trie
from skytally.llm.prefix_trie import conversation_trie

def trie(turns):
    return conversation_trie(turns, F.col("conv_id") - F.pmod("conv_id", F.lit(10)), F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4)


def by_hand(rows):
    original = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        original[conv_id].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(original):
        taken = crc32(str(c).encode()) % 4
        rebuilt = (*original.get(c - c % 10, [])[:taken], *original[c][taken:])
        ends[rebuilt].append(c)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        out.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node), sum(children(n) == 0 for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def test_equals_a_trie_of_whole_texts(spark, monkeypatch):
    # The turns are made up for the test.
    choose = random.Random(3)
    say = lambda: choose.choice(["hi", "hello", "é漢", "", None])
    rows = [(c, t if t or c % 7 else None, choose.choice(["user", "bot", None]), say()) for c in range(1, 45) for t in range(choose.choice([1, 2, 3, 6]))]
    rows += [(50, t, "user", "same") for t in range(9)] + [(c, t, "user", "same") for c in (60, 61, 62, 200_000, 200_001) for t in range(9)] + [(33, 0, None, None)] * 2
    monkeypatch.setattr(prefix_trie, "_BLOCK", 4)
    found = trie(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int"))
    assert sorted((tuple(r)[:-1] for r in found.collect()), key=repr) == by_hand(rows)


def test_no_conversations(spark):
    empty = spark.createDataFrame([(None, 1, "user", "made up")], "conv_id long, turn long, role string, text string")
    assert trie(empty).count() == 0

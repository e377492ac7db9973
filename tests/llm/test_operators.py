"""The text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm import exact_dedup, language, lexical_index, main_text, mixing, near_dedup, packing, repeated_spans, toxicity, vector_forest, warc
from skytally.llm.minimum_cut import source_side
from skytally.llm.patricia import PatriciaTrie
from skytally.llm.suffix_sort import deep_shallow_order

DOCS = "doc_id long, text string, lang string, source string, kept string, label long"


def random_words(rng, n, vocabulary=400):
    return " ".join(f"w{x:x}" for x in rng.integers(0, vocabulary, n))


def documents(spark, texts):
    """Rows with columns that also name results."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, empty texts and a very long one."""
    rng = np.random.default_rng(5)
    base = [random_words(rng, n, 5_000) for n in (3, 4, 5, 40, 120, 300, 800)]
    near = []
    for share in (0.01, 0.02, 0.03, 0.05, 0.08) * 6:
        words = base[5].split()
        for i in np.flatnonzero(rng.random(len(words)) < share):
            words[i] = f"new{rng.integers(1_000_000)}"
        near.append(" ".join(words))
    passage = random_words(rng, 30, 9_000)
    with_passage = [f"{random_words(rng, 50, 9_000)} é {passage} {random_words(rng, 20, 9_000)}" for _ in range(20)]
    return [*base, *near, *with_passage, None, "", " \n", "!", base[4].upper(), base[4], base[3], random_words(rng, 30_000, 90_000), "a" * 500, "a" * 300, "ÀB" * 60, "àb" * 60]


def rows_by_id(df):
    return {row[0]: row for row in df.collect()}


def test_exact_groups(spark, texts):
    found = rows_by_id(exact_dedup.exact_groups(documents(spark, texts), keep="largest"))
    plain = [(t or "").encode().lower() for t in texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), sha256(text).hexdigest())
    assert exact_dedup.exact_groups(documents(spark, []).limit(0)).count() == 0
    kept = exact_dedup.drop_exact_copies(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns and kept.count() == len(set(plain))


def test_trie_spills_and_merges():
    rng = np.random.default_rng(1)
    keys = [bytes(rng.integers(97, 100, rng.integers(0, 12)).astype(np.uint8)) for _ in range(5_000)]
    trie = PatriciaTrie(lambda a, b: (a[0], a[1] + b[1]), memory_limit=10_000)
    for key in keys:
        trie.insert(key, (key, 1))
    assert sorted(trie.values()) == sorted((k, keys.count(k)) for k in set(keys))


def test_trie_spills_above_a_spilled_part():
    header, rng = b"h" * 1_000, np.random.default_rng(2)
    keys = [header + rng.bytes(100) for _ in range(300)] + [bytes([i]) + rng.bytes(300) for i in range(60)] * 2 + [header + b"more", header[:500]]
    trie = PatriciaTrie(lambda a, b: a + b, memory_limit=8_000)
    for key in keys:
        trie.insert(key, 1)
    assert sorted(trie.values()) == [1] * 302 + [2] * 60


def test_near_duplicate_groups(spark, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = rows_by_id(near_dedup.near_duplicate_groups(documents(spark, texts)))
    assert [tuple(found[i]) for i in range(len(sets))] == [(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]
    assert near_dedup.near_duplicate_groups(documents(spark, []).limit(0)).count() == 0


def test_near_groups_with_unlike_signatures(spark):
    """Two texts share 300 of 400 shingles, but by chance only 80 of 128 signature slots."""
    words = [f"w{x:x}" for x in np.random.default_rng(276).integers(0, 1 << 30, 404)]
    pair = [" ".join(words[:354]), " ".join(words[:304] + words[354:])]
    one, two = near_dedup.signatures(near_dedup.shingle_sets([text.encode() for text in pair]))
    assert np.count_nonzero(one == two) == 80
    assert [row.component_id for row in near_dedup.near_duplicate_groups(documents(spark, pair)).collect()] == [0, 0]


def test_repeated_spans(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(t.encode() if t else b"" for t in texts):
        own = [text[p : p + 50] for p in range(len(text) - 49)]
        gone = np.zeros(len(text), bool)
        for p, string in enumerate(own):
            if string in seen:
                gone[p : p + 50] = True
        seen.update(own)
        expected[i] = (len(text), bytes(b for b, g in zip(text, gone) if not g))
    found = rows_by_id(repeated_spans.remove_repeated_spans(documents(spark, texts)))
    assert {i: (row.n_bytes, bytes(row.kept)) for i, row in found.items()} == expected
    assert all(sum(s.end - s.start for s in row.spans) == row.n_bytes - len(row.kept) for row in found.values())
    assert repeated_spans.remove_repeated_spans(documents(spark, []).limit(0)).count() == 0


def test_deep_shallow_order():
    rng = np.random.default_rng(2)
    strings = rng.integers(97, 99, (3_000, 50)).astype(np.uint8)
    strings[:2_000, :45] = 97
    order, begins = deep_shallow_order(strings)
    in_order = [strings[i].tobytes() for i in order]
    assert in_order == sorted(s.tobytes() for s in strings)
    assert begins.tolist() == [i == 0 or in_order[i] != in_order[i - 1] for i in range(len(in_order))]


def test_mixture_follows_weights(spark):
    docs = spark.createDataFrame([(i, "x" * 10, "a" if i % 4 else None) for i in range(8_000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"a": 1.0, "unknown": 3.0}, epochs=2.0)
    assert mixed.where("source is null").isEmpty()
    counts = {row["n"]: row["docs"] for row in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).groupBy("n").agg(F.count("*").alias("docs")).collect()}
    assert abs(sum(n * d for n, d in counts.items()) - 2 * 8_000) < 600  # the source that is absent gets no share
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, {"a": 1.0, "unknown": 3.0}, epochs=2.0).collect())
    even = mixing.mix_sources(docs, smoothing=0.0).groupBy("source").count().collect()
    assert max(r["count"] for r in even) < 1.1 * min(r["count"] for r in even)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2_000, 16))
    vectors[7] = vectors[0]
    vectors[9] = vectors[0]
    odd = [(5_000, None), (5_050, [0.0] * 16), (5_100, [float("nan")] * 16), (5_150, [None] + [1.0] * 15)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_forest.nearest_vectors(table, table.where("vec_id % 50 = 0"), shard_rows=600).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 2_000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(2_000), -np.round(scores, 12)))[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(scores[r.vec_id] - r.score) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 40 and len(found) == 200
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 0), key=lambda r: r["rank"])][:2] == [7, 9]
    assert vector_forest.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>"</p>"</script></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class='ad-box'>Buy now.</div><article><h1>Caf&eacute; &amp; bar</h1>
<p>First  line,<br>second <b>bold</b>ly.<p>Short.</p><aside>Related things here.</aside><p>Last words of the story.</p>
<div id=comments><p>I liked this story very much.</p></div></article><form>Name <input></form><footer>&copy; us</foot"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>")], "page_id long, url string, html string")
    found = rows_by_id(main_text.extract_main_text(pages))
    assert found[1].text == "Café & bar First line, second boldly. Short. Last words of the story."
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == [""] * 3


PARAGRAPHS = "<p>" + "Words about the matter at hand, and more of them. " * 9 + "</p>"


@pytest.mark.parametrize(
    "page,kept,left",
    [
        (f"<article class='post has-sidebar'>{PARAGRAPHS}</article><footer>Imprint</footer>", "matter", "Imprint"),
        (f"<nav><a href=x>Home</a></nav><div id='search-results-page'><article>{PARAGRAPHS}</article></div>", "matter", "Home"),
        (f"<div class='social-policy'><h1>Title</h1>{PARAGRAPHS}</div><div class='site-footer'>All rights reserved.</div>", "Title", "rights"),
        (f"<article>{PARAGRAPHS}<ul><li><a href=a>First source</a></li><li><a href=b>Last source</a></li></ul></article>", "First source Last source", "href"),
        (f"<article>{PARAGRAPHS}</article><div class='comment-list'>{'<p>Nice words, thanks a lot.</p>' * 90}</div>", "matter", "thanks"),
    ],
)
def test_names_do_not_outweigh_the_text(page, kept, left):
    text = main_text.main_text(page)
    assert kept in text and left not in text


def test_minimum_cut():
    rng = np.random.default_rng(4)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        up, down = rng.integers(0, 6, (2, n)).astype(float).tolist()
        edges = [(a, b, float(rng.integers(0, 4))) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]
        cost = lambda side: sum(down[i] if side[i] else up[i] for i in range(n)) + sum(w for a, b, w in edges if side[a] != side[b])
        best = min(cost([code >> i & 1 == 1 for i in range(n)]) for code in range(1 << n))
        assert abs(cost(source_side(up, down, edges)) - best) < 1e-6


def test_archive_round_trip(spark, work_dir):
    large = "<p>é\r\n\r\nWARC/1.1\r\n" * 20_000
    html = {1: large, 2: "short", 3: large, 4: None, 5: "short", 6: "x" * 100, 7: "x" * 100, 8: "\n"}
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_pages(pages, f"{work_dir}/archive")
    chunks = warc.read_chunks(spark, f"{work_dir}/archive", chunk_size=1_000)
    first = {3: 1, 7: 6}
    for row in warc.archived_pages(chunks).collect():
        payload = (html[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first[row.page_id]) if row.page_id in first else ("response", None))
    parts = sorted((r.chunk_no, bytes(r.chunk_bytes)) for r in chunks.where("record_id = '<urn:page:1>'").collect())
    assert b"".join(p for _, p in parts) == large.encode() and max(len(p) for _, p in parts) <= 1_000
    warc.write_pages(pages.limit(0), f"{work_dir}/empty")
    assert warc.read_chunks(spark, f"{work_dir}/empty").count() == 0


def sentences(rng, words, n):
    return " ".join(rng.choice(words, n))


def test_languages(spark):
    rng = np.random.default_rng(6)
    words = {"en": "the and house water with this that have".split(), "de": "der und haus wasser mit dieser nicht schön".split(), "fr": "le et maison eau avec cette être garçon".split()}
    rows = [(i, sentences(rng, words[lang], 30), lang) for i, lang in enumerate(["en", "de", "fr"] * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None), (902, "", "de")], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 3 <> 1 or doc_id < 45"))
    found = rows_by_id(language.identify_language(docs, model))
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    unknown = language.identify_language(docs, language.fit_languages(docs.limit(0)))
    assert unknown.where("lang_pred <> 'und'").isEmpty()
    assert language.keep_identified(docs, model).count() == 90


def test_toxicity(spark):
    """The insults are made up for the test."""
    rng = np.random.default_rng(8)
    rows, labels = [], []
    for i in range(400):
        words = random_words(rng, int(rng.integers(5, 60)), 300).split()
        if i % 4 == 0:
            words[2] = rng.choice(["Grumblefool", "grumblefools", "GRUMB1EF00L", "grumblеfool"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1_000, None), (1_001, ""), (1_002, "a grumblefool pie")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels + [(1_500, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known.where("doc_id % 5 <> 0"), exceptions=("grumblefool pie",))
    found = rows_by_id(toxicity.score_toxicity(docs, model))
    assert all(found[i].predicted == toxic for i, toxic in labels)
    assert [found[i].predicted for i in (1_000, 1_001, 1_002)] == [0, 0, 0]


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark, texts), path, window=128).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    assert sum(sum(p.length for p in pieces) < 128 for pieces in sequences.values()) <= 1
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], np.uint16)
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == packing._checksum(ids[r.start : r.start + r.length]) and r.doc_tokens == len(ids) for r in own)
        assert sum(r.length for r in own) == len(ids)
    assert packing.pack_documents(documents(spark, []).limit(0), path).count() == 0


def single_token_words(path, n):
    """Words that are one token each when a space precedes them."""
    tokens = packing.load_encoding(path).token_byte_values()
    return [t[1:].decode() for t in tokens if t[:1] == b" " and t[1:].isalpha() and t[1:].islower() and len(t) > 4][:n]


def companions(rows):
    """The documents in each sequence."""
    found = {}
    for row in rows:
        found.setdefault(row.sequence_id, set()).add(row.doc_id)
    return list(found.values())


def test_packing_scores_all_terms(spark):
    """The first text shares 40 of its 100 words with the second, but none of its 60 rarest."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = single_token_words(path, 700)
    texts = [words[:100], words[60:100], *(words[i : i + 60] for i in range(100, 700, 60))]
    rows = packing.pack_documents(documents(spark, [" " + " ".join(t) for t in texts]), path, window=142).collect()
    assert {0, 1} in companions(rows)


def test_packing_brings_copies_together(spark):
    """Each of 3,500 texts occurs twice, and a window has room for two."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words, rng = single_token_words(path, 2_000), np.random.default_rng(4)
    texts = [" " + " ".join(words[i] for i in rng.choice(len(words), 8, replace=False)) for _ in range(3_500)]
    found = companions(packing.pack_documents(documents(spark, texts + texts), path, window=18).collect())
    assert sorted(map(sorted, found)) == [[i, i + 3_500] for i in range(3_500)]


def test_packing_in_groups(spark):
    """Texts on eight subjects, packed in groups much smaller than the corpus, stay with their subject."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words, rng = single_token_words(path, 1_600), np.random.default_rng(8)
    texts = [" " + " ".join(words[200 * (i % 8) + j] for j in rng.choice(200, 15, replace=False)) for i in range(2_400)]
    rows = packing.pack_documents(documents(spark, texts), path, window=64, group=300).collect()
    assert sum(r.length for r in rows) == 16 * len(texts)
    found = companions(rows)
    assert len(found) == 16 * len(texts) // 64
    assert np.mean([len({i % 8 for i in ids}) == 1 for ids in found]) > 0.8


def test_windows_take_the_best_unused_neighbours():
    """Against a plain loop that scores one seed at a time."""
    rng = np.random.default_rng(3)
    pieces = [rng.integers(0, 60, n).astype(np.uint16) for n in rng.integers(1, 40, 90)]
    rarity, lengths = rng.random(1 << 16).astype(np.float32), np.array([len(p) for p in pieces])
    found = list(lexical_index.fill_windows(lexical_index.index_pieces(pieces, rarity, 20.0), lengths, 50))
    left = lengths.copy()

    def bm25(seed, piece):
        counts = {t: int((pieces[piece] == t).sum()) for t in set(pieces[seed].tolist())}
        return sum(rarity[t] * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * lengths[piece] / 20.0)) for t, c in counts.items())

    for sequence in found:
        seed = sequence[0][0]
        assert left[seed] == left.max()
        ranked = sorted((i for i in range(90) if left[i] and i != seed), key=lambda i: -bm25(seed, i))
        assert [piece for piece, _, _ in sequence[1:]] == ranked[: len(sequence) - 1]
        for piece, start, length in sequence:
            assert start == lengths[piece] - left[piece]
            left[piece] -= length
        assert sum(length for _, _, length in sequence) == 50
    assert left.sum() < 50

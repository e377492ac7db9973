"""Byte-level BPE encoding and decoding with Spark's own functions.

Inside the expressions a token is one character, whose code is the token's id,
so a word being merged is a short string: looking up its neighbouring pairs in
the rank table finds the next merge, and replacing that pair applies it
everywhere at once.  ``aggregate`` folds these steps until no pair is left.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.staging import stored

#: How a text is cut before merging, the vocabulary's published pattern; (?U) makes \s mean any Unicode white space.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: At most so many frequent words, none longer than so many characters, are merged once for all texts.
_FREQUENT_WORDS, _FREQUENT_LENGTH = 1 << 19, 32
#: Characters from here on are surrogates and can't stand for a token.
_MOST_TOKENS = 0xD800
_BYTES = "".join(map(chr, range(256)))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, a line of base64 text and rank for each."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if max(ranks.values()) >= _MOST_TOKENS:
        raise ValueError(f"ids must be below {_MOST_TOKENS}")
    return ranks


def ranked_merges(ranks: dict[bytes, int]) -> dict[str, str]:
    """For each pair of tokens that merges, the merged token and the pair; sorted by value, the lowest rank comes first.

    A token has one such pair: what merging its bytes leaves just before the last step.
    """
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], _MOST_TOKENS))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            pair = "".join(chr(ranks[part]) for part in parts)
            merges[pair] = chr(rank) + pair
    return merges


def _table(spark: SparkSession, entries: dict[str, str]) -> Column:
    """A literal hash table from text to text for ``_find``: a map for each checksum's slot."""
    slots: list[list[tuple[str, str]]] = [[] for _ in range(max(1, len(entries)))]
    for key, value in entries.items():
        slots[crc32(key.encode()) % len(slots)].append((key, value))
    kind = pa.list_(pa.map_(pa.string(), pa.string()))
    return spark.createDataFrame(pa.table({"slots": pa.array([slots], kind)})).scalar()


def _find(table: Column, key: Column) -> Column:
    return F.element_at(F.get(table, (F.crc32(key.cast("binary")) % F.size(table)).cast("int")), key)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _merged(word: Column, merges: Column, byte_tokens: str) -> Column:
    """The token characters of a word, each followed by a zero character."""

    def state(tokens: Column) -> Column:
        pairs = F.regexp_extract_all(tokens, F.lit("(?s)(?=(..))"), F.lit(1))
        return F.struct(tokens.alias("tokens"), F.array_min(F.transform(pairs, lambda pair: _find(merges, pair))).alias("next"))

    def step(at: Column, _: Column) -> Column:
        following = F.replace(at["tokens"], F.substring(at["next"], 2, 2), F.substring(at["next"], 1, 1))
        return F.when(at["next"].isNull(), at).otherwise(_let(following, state))

    fold = lambda tokens: F.aggregate(F.sequence(F.lit(1), F.char_length(tokens)), state(tokens), step, lambda at: at["tokens"])
    # translate() drops what maps to the zero character, so that one takes a detour.
    detour = chr(_MOST_TOKENS - 1)
    single = F.translate(F.decode(word.cast("binary"), "ISO-8859-1"), _BYTES, byte_tokens.replace("\0", detour))
    tokens = _let(F.replace(single, F.lit(detour), F.lit("\0")), fold)
    return F.regexp_replace(tokens, "(?s)(.)", "$1\0")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def _frequent_words(texts: DataFrame, text: str) -> DataFrame:
    """The most frequent repeated words, a bounded number of them."""
    words = texts.select(F.explode(_words(F.col(text))).alias("word")).where(F.char_length("word") <= _FREQUENT_LENGTH)
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    counted = stored(counted.select("word", F.floor(8 * F.log2("n")).alias("level")), "word-levels")
    lowest, held = None, 0
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):
        if (held := held + n) > _FREQUENT_WORDS:
            break
        lowest = level
    return counted.where(F.col("level") >= F.lit(lowest))


def encode_texts(texts: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``texts`` with ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    Every match of ``SPLIT_PATTERN`` is merged by itself, and no text is read as a
    special token.  A null or empty text has no ids.  Repeated rows are encoded
    row by row; other columns stay as they are.

    Frequent words are merged once and found in a table of bounded size; others
    are merged where they stand, so texts are never shuffled.
    """
    spark = texts.sparkSession
    byte_tokens = "".join(chr(ranks[bytes([i])]) for i in range(256))
    merges = _table(spark, ranked_merges(ranks))
    frequent = _frequent_words(texts, text).repartition("word").withColumn("_merges", merges)
    found = frequent.select("word", _let(F.col("_merges"), lambda t: _merged(F.col("word"), t, byte_tokens)).alias("tokens")).toArrow()
    known = _table(spark, dict(zip(found["word"].to_pylist(), found["tokens"].to_pylist(), strict=True)))

    def encoded(tables: Column) -> Column:
        token = lambda word: F.coalesce(_find(tables["known"], word), _merged(word, tables["merges"], byte_tokens))
        return F.encode(F.array_join(F.transform(_words(F.col(text)), token), ""), "UTF-16LE")

    tables = texts.withColumn("_known", known).withColumn("_merges", merges)
    ids = _let(F.struct(F.col("_known").alias("known"), F.col("_merges").alias("merges")), encoded)
    return tables.withColumn("ids", ids).drop("_known", "_merges")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of all tokens of ``ids``, one after another; null where ``ids`` is null."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.decode("latin-1")
    table = encoded.sparkSession.createDataFrame(pa.table({"pieces": pa.array([pieces])})).scalar()
    tokens = F.regexp_extract_all(F.decode(F.col(ids), "UTF-16LE"), F.lit("(?s)(.)\0"), F.lit(1))
    piece = lambda table: F.array_join(F.transform(tokens, lambda token: F.get(table, F.ascii(token))), "")
    joined = _let(F.col("_pieces"), lambda table: F.encode(piece(table), "ISO-8859-1"))
    return encoded.withColumn("_pieces", table).withColumn("decoded", joined).drop("_pieces")

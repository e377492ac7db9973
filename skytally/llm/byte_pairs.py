"""Token ids of a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in ``path`` for fast encoding; special tokens are ordinary text.

    Byte-level vocabularies write a byte as the character of that code where it
    is printable; the others follow from code 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

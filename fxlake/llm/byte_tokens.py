"""Whole texts as token ids of a byte-level tokenizer file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern above runs out of stack on white space much longer than this.
LONG_GAP = re.compile(r"\s{5000}")


def byte_characters() -> dict[str, int]:
    """The characters that these files write for bytes: printable ones stand for themselves, others follow from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteTokenizer:
    """Encodes texts as the file says, without tokens added around them.

    With ``plain``, the strings of special tokens are text like any other. The
    ids must follow the order of the merges, as in all such files that are
    written from ranks.
    """

    def __init__(self, definition: str, plain: bool = False):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = plain
        characters = byte_characters()
        special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in json.loads(definition)["model"]["merges"]]
        vocabulary = {token: i for token, i in self.library.get_vocab(with_added_tokens=False).items() if token not in special}
        merged = [vocabulary[a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("token ids don't follow the order of the merges")
        self.bytes_of = {i: bytes(map(characters.__getitem__, token)) for token, i in vocabulary.items()}
        self.fast = tiktoken.Encoding(
            "bytes", pat_str=SPLIT, mergeable_ranks={token: i for i, token in self.bytes_of.items()}, special_tokens={} if plain else special)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit numbers; none for a null or empty text."""
        if text and len(text) >= 5000 and LONG_GAP.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text or "", allowed_special="all")


@lru_cache(2)
def shared_tokenizer(definition: str, plain: bool = False) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python process."""
    return ByteTokenizer(definition, plain)

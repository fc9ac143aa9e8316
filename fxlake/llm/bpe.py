"""Byte-pair encoding and decoding of whole texts by a traversal of a word trie.

Distinct words go into a trie, so words with a common start share its nodes.
For the symbols on the path to a node, the encoding is known from its last
token alone: what precedes that token is the encoding of a shorter prefix, on
the same path. Walking the trie depth first therefore encodes every shared
prefix once. Which token is last follows from the merge rules: it is the one
suffix token that would stay separate from the last token before it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fxlake.llm.texts import id_type, small_batches, without_collector
from fxlake.session import ship_package

CACHED_CHUNKS = 400_000


class TrieEncoder:
    """Token ids of pre-split words under one merge table; ``suffix`` marks a word's last symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.decimal = {token: str(i) for token, i in vocabulary.items()}
        self.suffix = suffix
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.merged = {a + b for a, b in self.rank}
        self.origins: dict[str, tuple[int, str, str] | None] = {}
        self.separate = lru_cache(1 << 20)(self._separate)

    def symbols(self, word: str) -> tuple[str, ...]:
        return (*word[:-1], word[-1] + self.suffix)

    def _origin(self, token: str) -> tuple[int, str, str] | None:
        """The merge that completes a token from its symbols: rank and both halves.

        A single symbol has rank -1. None for a token that the merge rules
        never arrive at.
        """
        if token not in self.origins:
            whole = self.suffix and token.endswith(self.suffix)
            parts = list(self.symbols(token[: -len(self.suffix)])) if whole else list(token)
            found = (-1, "", "")
            while len(parts) > 1:
                rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.rank):
                    found = None
                    break
                found = rank, parts[at], parts[at + 1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.origins[token] = found
        return self.origins[token]

    def _separate(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other stay as they are when merged from their symbols.

        Goes back through the merges that formed the two sides of the border,
        latest first. At no time may the two symbols that met there have had a
        merge of their own that was due earlier. Of equal merges the left one
        is due first.
        """
        one, two = self._origin(left), self._origin(right)
        if one is None or two is None or (left, right) in self.rank:
            return False
        never = len(self.rank)
        while one[0] >= 0 or two[0] >= 0:
            if one[0] > two[0]:
                due, left = one[0], one[2]
                one = self._origin(left)
            else:
                due, right = two[0] + 1, two[1]
                two = self._origin(right)
            if self.rank.get((left, right), never) < due:
                return False
        return True

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct non-empty word with its tokens.

        Sorted words are the trie in depth-first order: from one word to the
        next the walk goes back up to the node where they part, and ``last``
        and ``starts`` hold the states of the nodes down to there: the last
        token of the encoding up to a node, and where that token starts.
        """
        last: list[str] = []
        starts: list[int] = []
        before = ""
        merged, separate = self.merged, self.separate
        for word in sorted(words):
            shared, size = 0, len(word)
            most = min(len(last), size - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared:], starts[shared:]
            path = word + self.suffix
            for end in range(shared + 1, size + 1):
                stop = end if end < size else None
                start = end - 1
                token = path[start:stop]
                if start and not separate(last[start - 1], token):
                    start -= 1
                    token = path[start:stop]
                    while start and not (token in merged and separate(last[start - 1], token)):
                        start -= 1
                        token = path[start:stop]
                last.append(token)
                starts.append(start)
            at, tokens = size, []
            while at:
                tokens.append(last[at - 1])
                at = starts[at - 1]
            # The last node closes this word; a longer word passes it without the suffix.
            del last[-1], starts[-1]
            yield word, tokens[::-1]
            before = word


def _joined(entries: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    if not entries:
        return 0, "", ""
    numbers, ids, tokens = zip(*entries)
    return sum(numbers), " ".join(ids), " ".join(tokens)


class TextEncoder:
    """Encodes whole texts as a tokenizer file describes: its normaliser, word split and merge table.

    Only files whose words never contain white space are supported, since
    texts are cut at spaces and line feeds and every distinct chunk is
    encoded once. Texts that hold a special token's string get that token.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = TrieEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.library = Tokenizer.from_str(definition)
        special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.tokens: dict[str, tuple[int, str, str]] = {}
        # Every chunk seen lately; None for one without tokens.
        self.known: dict[str, tuple[int, str, str] | None] = {}

    def _normal(self, text: str) -> str:
        return self.library.normalizer.normalize_str(text) if self.library.normalizer else text

    def _split_any(self, chunk: str) -> list[tuple[bool, str]]:
        """Words of one chunk; special tokens in it are marked."""
        out = []
        for part in re.split(f"({self.special.pattern})", chunk):
            if self.special.fullmatch(part):
                out.append((True, part))
            elif part:
                out += [(False, word) for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self._normal(part))]
        return out

    def _split(self, chunks: list[str]) -> dict[str, list[tuple[bool, str]]]:
        """The words of each distinct chunk; all without special tokens or white space are split in one call."""
        plain = [chunk for chunk in chunks if chunk.split() == [chunk] and not self.special.search(chunk)]
        out = {chunk: self._split_any(chunk) for chunk in set(chunks).difference(plain)}
        normal = self._normal(" ".join(plain)).split(" ")
        out |= {chunk: [] for chunk in plain}
        ends = accumulate(len(chunk) + 1 for chunk in normal)
        end, words = 0, []
        following = iter(plain)
        for word, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(" ".join(normal)):
            while start >= end:
                end, words = next(ends), out[next(following)]
            words.append((False, word))
        return out

    def _entry(self, tokens: list[str]) -> tuple[int, str, str]:
        """How many tokens, their ids in decimal and their strings."""
        return len(tokens), " ".join([self.words.decimal[t] for t in tokens]), " ".join(tokens)

    def _learn(self, chunks: list[str]) -> None:
        split = self._split(chunks)
        new = {word for words in split.values() for special, word in words if not special and word not in self.tokens}
        self.tokens.update((word, self._entry(tokens)) for word, tokens in self.words.encode(new))
        for chunk, words in split.items():
            found = [(1, str(self.library.token_to_id(w)), w) if special else self.tokens[w] for special, w in words]
            self.known[chunk] = found[0] if len(found) == 1 else _joined(found) if found else None

    def encode(self, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        """Number of tokens, ids in decimal joined by a space, and the decoded text, for each text."""
        chunks = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known, self.tokens = {}, {}
        known = self.known
        self._learn(list(set(chain.from_iterable(chunks)).difference(known)))
        for each in chunks:
            yield _joined([entry for chunk in each if (entry := known[chunk])])


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Encode and decode every whole text of ``docs``.

    Returns, for every row, ``doc_id``, ``n_tokens``, the SHA-256 of the ids
    (decimal, joined by one space) and of the decoded text, and with
    ``keep_text`` the ``ids`` and ``decoded`` texts themselves. Null and empty
    texts have no tokens. Rows may repeat; other columns are not read.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        for rows in small_batches(batches):
            done = list(encoder.encode(rows["text"]))
            columns = [rows["doc_id"], [n for n, _, _ in done], [sha(ids) for _, ids, _ in done], [sha(t) for _, _, t in done]]
            if keep_text:
                columns += [[ids for _, ids, _ in done], [t for _, _, t in done]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids", "decoded"] * keep_text]
    source = docs.select("doc_id", docs[text].alias("text"))
    kinds = [id_type(docs, "doc_id"), "long", *["string"] * (len(names) - 2)]
    types = [pa.int64() if k in ("long", "bigint") else pa.int32() if k == "int" else pa.string() for k in kinds]
    return source.mapInArrow(without_collector(run), ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))

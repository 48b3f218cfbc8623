"""Exact byte-pair encoding in linear time, and decoding through an offset table.

The usual encoder applies merges by rank, again and again. This one walks a
word once: an Aho-Corasick automaton finds the longest vocabulary token that
starts at every position, and a token is taken when merging could have left it
next to the previous one. When no token fits, the encoder steps back and tries
a shorter one. Which neighbours can stand side by side follows from the merge
table alone, so the result equals that of rank-ordered merging.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words whose ids a task keeps at a time.
CACHED_WORDS = 400_000
_LAST = 0x1000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
    return [chr(moved.get(b, b)) for b in range(256)]


class _Filled(dict):
    """A table whose entries are worked out when first asked for."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        found = self[key] = self.work(key)
        return found


class PairEncoder:
    """Encodes single words; built from a vocabulary and its merges in rank order.

    A word-end suffix is folded into the last character, so that every symbol
    is one character.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = ""):
        import ahocorasick

        def folded(token: str) -> str:
            if suffix and len(token) > len(suffix) and token.endswith(suffix):
                token = token[:-len(suffix)]
                return token[:-1] + chr(ord(token[-1]) + _LAST)
            return token

        self.suffix = suffix
        self.text: dict[int, str] = {}
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.joined[a, b] = both
            if both not in self.halves:
                self.halves[both], self.rank[both] = (a, b), rank
        for token, number in vocabulary.items():
            self.text[number] = folded(token)
        self.number = {text: number for number, text in self.text.items()}
        self.fits = _Filled(lambda pair: self.can_follow(*pair))
        self.shorter = _Filled(self._next_shorter)
        self.matches = ahocorasick.Automaton()
        for number, text in self.text.items():
            if number not in self.halves or self.can_follow(*self.halves[number], below=self.rank[number]):
                self.matches.add_word(text, (len(text), number))
        self.matches.make_automaton()

    def can_follow(self, left: int, right: int, below: int = 1 << 60) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours, using merges of a rank under ``below``.

        Undo merges of the two tokens, latest first. If the pieces that touch
        could ever have merged earlier than the step just undone, they would have.
        """
        limit = below
        while True:
            both = self.joined.get((left, right))
            if both is not None and self.rank[both] < limit:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                limit, left = min(below, left_rank), self.halves[left][1]
            else:
                # At equal ranks the left merge happens first.
                limit, right = min(below, right_rank + 1), self.halves[right][0]

    def _next_shorter(self, token: int) -> int | None:
        text = self.text[token]
        for end in range(len(text) - 1, 0, -1):
            number = self.number.get(text[:end])
            if number is not None and text[:end] in self.matches:
                return number
        return None

    def encode(self, word: str) -> list[int]:
        """Token ids of a word given in byte letters, without its suffix."""
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + _LAST)
        longest: list = [None] * len(word)
        sizes = [0] * len(word)
        for end, (size, number) in self.matches.iter(word):
            start = end - size + 1
            if size > sizes[start]:
                sizes[start], longest[start] = size, number
        if sizes[0] == len(word):
            return [longest[0]]
        tokens: list[int] = []
        fits, text = self.fits, self.text
        dead = bytearray(len(word) + 1)  # places from which the rest of the word can't be encoded
        at, size = 0, len(word)
        token = longest[0]
        while at < size:
            end = at + len(text[token])
            if not dead[end] and (not tokens or fits[tokens[-1], token]):
                tokens.append(token)
                at = end
                token = longest[at] if at < size else None
                continue
            token = self.shorter[token]
            while token is None:
                dead[at] = 1
                last = tokens.pop()
                at -= len(text[last])
                token = self.shorter[last]
        return tokens


class WordTokenizer(dict):
    """Lower-casing word tokenizer read from a ``tokenizer.json`` definition; maps white-space free pieces to id bytes.

    The definition must normalise by NFC, white space and lower case, and
    split words by a pattern that never spans white space.
    """

    def __init__(self, definition: str):
        import regex

        super().__init__()
        parts = json.loads(definition)
        kinds = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if kinds != ["NFC", "Replace", "Lowercase"] or splits[0].get("type") != "Split" or parts["decoder"]:
            raise ValueError("this tokenizer definition is not a lower-casing word tokenizer")
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.space = regex.compile(r"\s+")
        model = parts["model"]
        self.encoder = PairEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {x["content"]: np.uint32(x["id"]).tobytes() for x in parts["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.words = _Filled(self._word)

    def __missing__(self, piece: str) -> bytes:
        """Ids of a piece between white space, from the ids of its words."""
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.words.clear()
            self.encoder.fits.clear()
        words = [piece] if piece.isalpha() else self.pattern.findall(piece)
        found = self[piece] = b"".join([self.words[x] for x in words])
        return found

    def _word(self, word: str) -> bytes:
        if not word.isascii() or not word.isprintable():
            word = "".join([self.letters[b] for b in word.encode()])
        return array("I", self.encoder.encode(word)).tobytes()

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # these separate words for str.split only
            return b"".join([self[x] for x in self.space.split(text)])
        return b"".join(map(self.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text; the strings of special tokens become their ids."""
        if self.special_pattern is None or not any(x in text for x in self.special):
            return self._plain(text)
        return b"".join([self.special[x] if i % 2 else self._plain(x) for i, x in enumerate(self.special_pattern.split(text))])


class TokenTexts:
    """All token texts in one byte string with an offset per id; decoding copies slices of it."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        names = parts["model"]["vocab"] | {x["content"]: x["id"] for x in parts["added_tokens"]}
        texts = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            texts[number] = name.encode() + b" "
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in texts])))

    def decode(self, ids: bytes) -> str:
        """Token texts joined by spaces, as for definitions without a decoder of their own."""
        numbers = np.frombuffer(ids, "<u4")
        parts = []
        for start in range(0, len(numbers), 1 << 16):
            part = numbers[start:start + (1 << 16)]
            first = self.offsets[part]
            sizes = self.offsets[part + 1] - first
            ends = np.cumsum(sizes)
            parts.append(self.data[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)[:-1].decode()


def encode_text(text: Column, definition: str) -> Column:
    """Binary column with the token ids of each whole text; a null text counts as empty.

    ``definition`` is the content of a ``tokenizer.json`` file.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(definition)
        for texts in batches:
            yield pa.array([tokenizer.encode(x or "") for x in texts.to_pylist()], pa.binary())

    return encode(text)


def decode_ids(ids: Column, definition: str) -> Column:
    """Text column from a binary column of token ids; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = TokenTexts(definition)
        for rows in batches:
            yield pa.array([None if x is None else texts.decode(x) for x in rows.to_pylist()], pa.string())

    return decode(ids)

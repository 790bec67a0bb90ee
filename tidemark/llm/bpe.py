"""Byte-pair encoding by backtracking, and decoding by an offset table.

Applying merges one by one is slow for long words.  The encoder instead takes the longest
token at each place, found with an Aho-Corasick automaton, and goes on if merging could
leave it next to the one before; otherwise it takes a shorter one or steps back.  The
result is exactly what the merges give.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tidemark.llm.common import replaced, replaced_schema, text_slices

#: Text or ids handled at a time; a slice of texts becomes a larger one of token texts.
SLICE = 2 << 20
#: Distinct words whose ids a Python worker remembers; beyond that it starts afresh, with the same results.
REMEMBERED = 3 << 16
_WORD = regex.compile(r"\P{White_Space}+")
# Python's str.split also splits at these, which are not white space in Unicode.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class CompatiblePairs(dict):
    """Whether two tokens can stand next to each other, by ``left << 32 | right``, worked out at the first look-up."""

    def __init__(self, encoder: Bpe):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: int) -> bool:
        found = self[pair] = self.encoder.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return found


class Bpe(dict):
    """Token ids (as bytes of 32-bit integers) by word, encoded at the first look-up."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model, names = spec["model"], {"NFC", "Replace", "Lowercase"}
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        if (model["type"], {s["type"] for s in steps} - names, spec["decoder"], spec["post_processor"]) != ("BPE", set(), None, None):
            raise ValueError("only byte-level BPE on words, without decoder and post-processor, is supported")
        self.suffix = model["end_of_word_suffix"] or ""
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        if not pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"):
            raise ValueError("words must split into letters, single digits and other characters")
        # White space, letters and lower case of other than ASCII text depend on the Unicode version that the
        # tokenizer was built with, so its own steps prepare such words.
        self.pattern = regex.compile(pattern)
        own = Tokenizer.from_str(definition)
        self.prepared = own.normalizer.normalize_str if own.normalizer else str
        self.split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        # Letters that need no such step: Latin, Greek and Cyrillic ones with the lower case that Python knows too.
        common = [c for c in map(chr, range(0x530)) if self.prepared(c) == c.lower() != " " and len(self.split(f"a{c.lower()}a")) == 1]
        self.letters = frozenset(common) - {"Σ"}
        vocab = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merged = {(vocab[a], vocab[b]): vocab[a + b] for a, b in merges}
        self.parts = {token: pair for pair, token in self.merged.items()}
        if list(self.merged.values()) != sorted(self.merged.values()) or len(self.parts) != len(merges):
            raise ValueError("token ids must follow the order of the merges")
        self.compatible = CompatiblePairs(self)
        self.known_parts: dict[str, bytes] = {}

        # The last character of a word, with the suffix, is a symbol of its own.
        self.symbols = byte_symbols()
        self.automaton = ahocorasick.Automaton()
        reachable: set[int] = set()
        words: dict[str, int] = {}
        for text, token in sorted(vocab.items(), key=lambda x: x[1]):
            pair = self.parts.get(token)
            if pair is None or (reachable.issuperset(pair) and self.stay_apart(*pair, token)):
                reachable.add(token)
                last = text.endswith(self.suffix) and text != self.suffix and self.suffix
                word = self.closed(text.removesuffix(self.suffix)) if last else text
                self.automaton.add_word(word, token)
                words[word] = token
        self.automaton.make_automaton()
        # By token: its number of symbols, and the longest other token that it starts with (or -1).
        self.length, self.shorter = [0] * len(vocab), [-1] * len(vocab)
        for word, token in words.items():
            self.length[token] = len(word)
            self.shorter[token] = next((words[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in words), -1)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # Every token's text with a space behind it, in one buffer; token i is buffer[offsets[i]:offsets[i + 1]].
        by_id = {i: t for t, i in {**vocab, **self.special}.items()}
        pieces = [by_id.get(i, "").encode() + b" " for i in range(max(by_id) + 1)]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    @staticmethod
    def closed(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + 0x1000)

    def stay_apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether merges below ``limit`` leave ``left`` next to ``right``.

        Goes back in time: of the two tokens, the one merged later is taken apart, and at no
        point may the two at the border have had an earlier merge of their own.
        """
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left not in self.parts and right not in self.parts:
                return True
            if left > right:
                limit, left = left, self.parts[left][1]
            else:
                # At equal rank the merge further left comes first.
                limit, right = right + 1, self.parts[right][0]

    def encode_symbols(self, word: str) -> list[int]:
        """Tokens of one pre-token, given as symbols."""
        longest, length, shorter, fits = self.automaton.iter_long, self.length, self.shorter, self.compatible
        taken: list[int] = []
        dead: set[int] = set()
        at, token = 0, next(longest(word))[1]
        while True:
            while token >= 0 and (at + length[token] in dead or (taken and not fits[taken[-1] << 32 | token])):
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at += length[token]
                if at == len(word):
                    return taken
                token = next(longest(word, at))[1]
            else:
                # Nothing goes on from here, so the token before must be shorter.
                dead.add(at)
                token = taken.pop()
                at -= length[token]
                token = shorter[token]

    def __missing__(self, word: str) -> bytes:
        # Letters, and letters before one mark, are pre-tokens as they are; only the rest needs the pattern.
        marked = word[-1] in ".,;:!?"
        body = word[:-1] if marked else word
        if body.isalpha() and (body.isascii() or self.letters.issuperset(body)):
            found = self.encode_part(body.lower()) + (self.encode_part(word[-1]) if marked else b"")
        elif word.isascii():
            found = b"".join(map(self.encode_part, self.pattern.findall(word.lower())))
        else:
            found = b"".join(self.encode_part(part) for part, _ in self.split(self.prepared(word)))
        self[word] = found
        return found

    def encode_part(self, part: str) -> bytes:
        found = self.known_parts.get(part)
        if found is None:
            symbols = part if part.isascii() and part.isprintable() else "".join([self.symbols[b] for b in part.encode()])
            ids = self.encode_symbols(self.closed(symbols) if self.suffix else symbols)
            found = self.known_parts[part] = array("i", ids).tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as bytes of 32-bit integers."""
        if not text:
            return b""
        for known in (self, self.known_parts, self.compatible):
            if len(known) > REMEMBERED:
                known.clear()
        if self.special_pattern is not None and "<" in text:
            parts = self.special_pattern.split(text)
            if len(parts) > 1:
                return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        words = _WORD.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Texts of consecutive id lists that end at ``ends``: token texts joined by spaces."""
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        to = np.concatenate([[0], np.cumsum(sizes)])
        data = self.buffer[np.repeat(self.offsets[ids] - to[:-1], sizes) + np.arange(to[-1])].tobytes()
        bounds = np.concatenate([[0], to[ends]])
        return [data[a: max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def bpe(definition: str) -> Bpe:
    return Bpe(definition)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def with_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Put the token ids of each whole text, as array ``name``, in place of the text.

    A null text has no tokens.  Special tokens in a text get their own ids.  A column that
    is already called ``name`` is replaced.
    """
    definition = read_tokenizer(tokenizer_file)
    docs = docs.drop(*{name} - {text})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe(definition)
        for batch in text_slices(batches, text, SLICE):
            found = [encoder.encode(t.as_py()) for t in batch.column(text)]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield replaced(batch, text, name, ids)

    return docs.mapInArrow(encode, replaced_schema(docs, text, name, "array<int>"))


def with_decoded_text(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", name: str = "text") -> DataFrame:
    """Put the text of each array of token ids, as column ``name``, in place of the ids; null stays null."""
    definition = read_tokenizer(tokenizer_file)
    encoded = encoded.drop(*{name} - {ids})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = bpe(definition)
        for batch in batches:
            sizes = batch.column(ids).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes, dtype=np.int64)
            first = 0
            while first < len(sizes):
                begin = int(ends[first] - sizes[first])
                last = max(first + 1, int(np.searchsorted(ends, begin + SLICE // 4, side="right")))
                part = batch.slice(first, last - first)
                values = part.column(ids).flatten().to_numpy(zero_copy_only=False)
                texts = decoder.decode(values, ends[first:last] - begin)
                texts = [t if there else None for t, there in zip(texts, part.column(ids).is_valid().to_pylist())]
                yield replaced(part, ids, name, pa.array(texts, pa.binary()).cast(pa.string()))
                first = last

    return encoded.mapInArrow(decode, replaced_schema(encoded, ids, name, "string"))

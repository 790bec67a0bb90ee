"""Decontamination against brute force; token counts and ids against the tokenizers' own libraries."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tidemark.llm.bpe import bpe, read_tokenizer, with_decoded_text, with_token_ids
from tidemark.llm.decontaminate import with_contamination
from tidemark.llm.queries import PIECE_MODEL, WORD_MODEL, document_tokens, tokenizer_file
from tidemark.llm.token_counts import piece_counter, token_count

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_contamination(spark, odd_docs, odd_texts, no_docs):
    items = [(1, prose(99, 20)), (2, "EN, ed"), (3, None), (4, "..."), (None, prose(1, 15)), (5, prose(99, 20)), (6, prose(77, 14))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            phrases.setdefault(tuple(w[i: i + 13]), set()).add("" if item is None else str(item))
    for size in (1 << 20, 40):
        rows = with_contamination(odd_docs, benchmark, phrase_bytes=size).select("doc_id", "text", "contamination.*").collect()
        assert len(rows) == len(odd_texts)
        for r in rows:
            w, hit, found = words(odd_texts[r.doc_id]), set(), set()
            for length in {len(p) for p in phrases}:
                for i in range(len(w) - length + 1):
                    if tuple(w[i: i + length]) in phrases:
                        hit.update(range(i, i + length))
                        found |= phrases[tuple(w[i: i + length])]
            assert (r.text, r.n_words, r.n_hit, r["items"]) == (odd_texts[r.doc_id], len(w), len(hit), sorted(found))
            assert {i for s in r.spans for i in range(s.start, s.end)} == hit
    assert with_contamination(no_docs, benchmark).count() == 0
    assert {r[0] for r in with_contamination(odd_docs, benchmark.limit(0)).select("contamination.n_hit").collect()} == {0}


@pytest.fixture(scope="module")
def strings():
    rnd = random.Random(1)
    letters = "abcdefghinrst'  .!É▁ñß0123\n😀ΣσĳǅＡ́ \x1c"
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(40))) for _ in range(3000)]
    return made + ["", " ", "  a  ", "a<|endoftext|>b<|startoftext|", "<s> </s>", "th" * 50, "We'll I'D it's", "a▁ b ▁"]


def test_word_tokens(strings):
    path = tokenizer_file(WORD_MODEL)
    reference = Tokenizer.from_file(path)
    reference.no_padding(), reference.no_truncation()
    encoder = bpe(read_tokenizer(path))
    for text, known in zip(strings, reference.encode_batch(strings, add_special_tokens=False)):
        ids = np.frombuffer(encoder.encode(text), np.int32)
        assert ids.tolist() == known.ids, text
        assert encoder.decode(ids, np.array([len(ids)]))[0].decode() == reference.decode(known.ids, skip_special_tokens=False)


def test_piece_counts(strings):
    with open(tokenizer_file(PIECE_MODEL), "rb") as f:
        model = f.read()
    reference = SentencePieceProcessor(model_proto=model)
    assert [piece_counter(model).count(t) for t in strings] == [len(reference.encode(t)) for t in strings]


def test_token_columns(spark, odd_docs, odd_texts, no_docs):
    path = tokenizer_file(WORD_MODEL)
    encoded = with_token_ids(odd_docs, path)
    assert encoded.columns.count("token_ids") == 1 and "text" not in encoded.columns
    decoded = {r.doc_id: r.text for r in with_decoded_text(encoded, path).collect()}
    assert decoded[4] == "x</w>" and decoded[1] == decoded[2] == "" and len(decoded) == len(odd_texts)
    nothing = with_decoded_text(encoded.select("doc_id", F.lit(None).cast("array<int>").alias("token_ids")), path)
    assert {r.text for r in nothing.collect()} == {None}
    counts = {r[0]: r[1] for r in odd_docs.select("doc_id", token_count(F.col("text"), tokenizer_file(PIECE_MODEL))).collect()}
    assert counts[1] == counts[2] == 0 and counts[11] > 30000
    assert with_token_ids(no_docs, path).count() == 0


def test_token_digests(spark, sf0001):
    reference = Tokenizer.from_file(tokenizer_file(WORD_MODEL))
    reference.no_padding(), reference.no_truncation()
    texts = dict(spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect())
    for r in document_tokens(spark, sf0001).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_every_code_point_is_encoded_as_by_the_library():
    path = tokenizer_file(WORD_MODEL)
    own, library = bpe(read_tokenizer(path)), Tokenizer.from_file(path)
    characters = [chr(c) for c in range(0x32400) if not 0xD800 <= c < 0xE000]
    for form in ("{}", "a{}b", "7{}"):
        texts = [form.format(c) for c in characters]
        ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [t for t, i in zip(texts, ids) if np.frombuffer(own.encode(t), np.int32).tolist() != i] == []

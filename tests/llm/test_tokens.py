"""Token ids, counts and digests against the public tokenizer libraries."""

from __future__ import annotations

import json
import os
import random
import time
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txrisk.llm import corpus, piece_codec, token_counts, token_store
from txrisk.session import job_dir

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = st.lists(st.sampled_from(["a", "the", "in", "'s", " ", "  ", "▁", "1", "\n", "ß", "漢", ".", "\x00", "<|endoftext|>", "er"]), max_size=40).map("".join)


@pytest.fixture(scope="module")
def pieces():
    with open(PIECES, "rb") as f:
        return piece_codec.PieceCodec(f.read()), sentencepiece.SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def byte_tokens():
    with open(BYTES, "rb") as f:
        content = f.read()
    return token_counts.ByteVocabulary(content), token_store.TextEncoder(content), Tokenizer.from_file(BYTES)


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(TEXTS, st.text(max_size=60)))
def test_piece_ids_and_decoded_text_are_the_librarys(pieces, text):
    own, library = pieces
    ids = library.encode(text, add_eos=True)
    assert own.encode(text) == ids
    assert own.decode(ids) == library.decode(ids)
    both = own.encode_and_decode(text)
    assert (both[0].tolist(), both[1]) == (ids, library.decode(ids))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(TEXTS, st.text(max_size=60)), max_size=4))
def test_byte_ids_and_counts_are_the_librarys(byte_tokens, texts):
    counter, encoder, library = byte_tokens
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == [len(i) for i in ids]
    assert [np.frombuffer(b, "<i4").tolist() for b in encoder.encode(texts)] == ids


def test_every_latin_character_is_cut_as_by_the_library(byte_tokens):
    # Made-up texts that put each character beside letters, numbers, spaces and itself.
    texts = [t for c in map(chr, range(0x250)) for t in (c + c, f"a{c}b {c} 1{c}2", f" {c}a{c} b", f"x,{c}!  {c}\n{c}", f"it's{c} '{c}")]
    library = byte_tokens[2].encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<i4").tolist() for b in byte_tokens[1].encode(texts)] == [e.ids for e in library]


def test_a_word_is_merged_once_whatever_stands_beside_it():
    with open(BYTES, "rb") as f:
        encoder = token_store.TextEncoder(f.read())
    merged, merge = [], encoder.words.make
    encoder.words.make = lambda word: merged.append(word) or merge(word)
    encoder.encode([f"so thre{a} thre{b}\nthre" for a in ",.;:" for b in "!?)"])
    assert sorted(merged) == sorted({*merged}) and merged.count(" thre") == 1


def test_a_file_that_changes_texts_first_is_followed():
    with open(BYTES) as f:
        file = json.load(f) | {"normalizer": {"type": "Lowercase"}}
    content = json.dumps(file).encode()
    texts = ["Some Words, SOME more", "ÉTÉ\nÉté 12"]
    want = [e.ids for e in Tokenizer.from_buffer(content).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<i4").tolist() for b in token_store.TextEncoder(content).encode(texts)] == want


def long_texts(size: int) -> list[str]:
    """Texts without a place to cut them: random letters, one letter, spaces, and spaces before a word."""
    letters = "".join(random.Random(size).choices("aeinrst", k=size))
    return [letters, "a" * size, " " * size, " " * size + "word" + " " * size, "▁" * size + letters]


def test_very_long_words_and_runs_of_spaces(pieces, byte_tokens):
    for size in (255, 256, 257, 3000, 100_000):
        texts = long_texts(size)
        start = time.process_time()
        ids, counts = [pieces[0].encode(t) for t in texts], byte_tokens[0].count(texts)
        taken = time.process_time() - start
        assert ids == [pieces[1].encode(t, add_eos=True) for t in texts]
        assert counts == [len(byte_tokens[2].encode(t, add_special_tokens=False).ids) for t in texts]
        # Time that grew with the square of the length would be many minutes here.
        assert taken < 60


def test_documents_come_back_as_ids_and_text(pieces, odd_docs):
    library = pieces[1]
    encoded = piece_codec.encode_documents(odd_docs, PIECES)
    wanted = [(r.doc_id, library.encode(r.text or "", add_eos=True)) for r in odd_docs.collect()]
    rows = [(r.doc_id, r.ids, r.decoded) for r in encoded.collect()]
    assert sorted(rows, key=str) == sorted([(i, ids, library.decode(ids)) for i, ids in wanted], key=str)
    hashed = [(i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(library.decode(ids).encode()).hexdigest()) for i, ids in wanted]
    assert sorted(map(tuple, piece_codec.digests(encoded).collect()), key=str) == sorted(hashed, key=str)


def test_odd_rows(odd_docs, no_docs):
    n = odd_docs.count()
    for count in (lambda d: piece_codec.encode_documents(d, PIECES), lambda d: token_counts.count_tokens(d, BYTES)):
        rows = count(odd_docs).collect()
        assert len(rows) == n
        assert count(no_docs).count() == 0
    empty = token_counts.count_tokens(odd_docs, BYTES).where("doc_id < 2").collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in empty] == [(0, 0, False)] * 2


def test_stored_ids_are_in_order_and_can_be_read_alone(spark, odd_docs, no_docs):
    path = job_dir(spark, "ids")
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_store.write_token_ids(docs, BYTES, path)
    library, start = Tokenizer.from_file(BYTES), 0
    index = token_store.token_index(token_store.read_token_ids(spark, path)).orderBy("doc_id").collect()
    for row, doc in zip(index, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.doc_id for r in token_store.read_token_ids(spark, path, [3]).collect()] == [3]
    token_store.write_token_ids(no_docs, BYTES, empty := job_dir(spark, "ids"))
    assert token_store.token_index(token_store.read_token_ids(spark, empty)).count() == 0
    token_store.write_token_ids(odd_docs, BYTES, odd := job_dir(spark, "ids"))
    assert token_store.token_index(token_store.read_token_ids(spark, odd)).count() == odd_docs.count()


def test_only_some_rows_of_a_batch_are_held_at_once(spark):
    sizes = []

    def columns(n: list) -> dict:
        sizes.append(len(n))
        return {"n": n}

    part = pa.RecordBatch.from_arrays([pa.array(range(2_500))], ["n"])
    out = list(corpus.batches(columns, "n long")(iter([part, part.slice(0, 0)])))
    assert sizes == [1000, 1000, 500]
    assert [n for batch in out for n in batch.column("n").to_pylist()] == [*range(2_500)]

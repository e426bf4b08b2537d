"""Pieces and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from helpers import ODD_TEXTS, documents

from condmon.llm import pieces, token_store
from condmon.workspace import new_work_dir


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    letters = "abcdehilnorst  \n\té▁-='1.,日　"
    return ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 300))) for _ in range(300)] + ["aeht" * 2000]


def test_pieces_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.default_model())
    model = pieces.load(pieces.default_model())
    for text, ids in zip(texts, pieces.encode_texts(model, pa.array(texts, pa.string())).to_pylist()):
        assert ids == library.encode(text or "") + [2]
        assert pieces.decode_ids(model, np.array(ids)).decode() == library.decode(ids)


def test_encoded_documents_decode_to_their_texts(spark):
    encoded = pieces.encode_documents(documents(spark, ODD_TEXTS))
    found = encoded.select("doc_id", pieces.decode(encoded.token_ids, pieces.default_model()).alias("text"))
    assert {r.doc_id: r.text for r in found.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert pieces.encode_documents(documents(spark, [])).count() == 0


def test_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 300, 3000)
    matrix = token_store.WaveletMatrix.build(values.astype(np.uint16), 9)
    assert (matrix.codes() == values).all()
    assert (matrix.access(np.arange(0, 3000, 7)) == values[::7]).all()
    for code in range(0, 310, 11):
        assert matrix.count(code, 1234) == (values[:1234] == code).sum()
        assert (matrix.occurrences(code) == np.flatnonzero(values == code)).all()


def test_token_files(spark, texts, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = new_work_dir(spark, "token-test")
    token_store.write_tokens(documents(spark, texts), path)
    found = {r.doc_id: r for r in token_store.read_documents(spark, path).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_work_dir(spark, "token-test")
    token_store.write_tokens(documents(spark, []), empty)
    assert token_store.read_documents(spark, empty).count() == 0


def test_new_words_are_encoded_many_at_once(texts, monkeypatch):
    library = token_store.load(token_store.default_tokenizer()).tokenizer
    # So few slots that most words take the place of others.
    monkeypatch.setattr(token_store.WordCache, "SLOT_BITS", 6)
    monkeypatch.setattr(token_store.WordCache, "TOKENS", 5000)
    cache = token_store.WordCache(library)
    handed, encode = [], token_store._encode
    monkeypatch.setattr(token_store, "_encode", lambda t, rows: handed.extend(rows) or encode(t, rows))
    rng = random.Random(3)
    words = ["".join(rng.choices("aehnrstüßдж", k=9)) for _ in range(5000)]
    for rows in ([" ".join(words)], texts, [" ".join(words[::-1]), None]):
        handed.clear()
        found = [x.tolist() for ids, n in token_store.encode_texts(cache, pa.array(rows, pa.string()), 2) for x in np.split(ids, np.cumsum(n)[:-1])]
        assert found == [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in rows]
        assert rows is texts or len(handed) < 50


def test_blocks_find_tokens():
    tokens = np.array([5, 70_000, 5, 2, 9, 2], np.uint32)
    row = token_store.Block.build(np.array([1, 2]), np.array([4, 2]), tokens).row(0, 0)
    block = token_store.Block.read(row)
    assert (block.tokens() == tokens).all()
    assert block.positions(5).tolist() == [0, 2] and block.positions(6).tolist() == []


def test_tokens_are_found_in_the_files(spark):
    texts = ["the cat and the dog", None, "", "dog " * 300, "the", *ODD_TEXTS]
    path = f"{new_work_dir(spark, 'test')}/tokens"
    token_store.write_tokens(documents(spark, texts), path)
    tokenizer = token_store.load(token_store.default_tokenizer()).tokenizer
    ids = {
        r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        for r in documents(spark, texts).select("doc_id", "text").collect()
    }
    frequent = tokenizer.encode(" dog").ids[0]
    missing = next(t for t in range(1000, 50000) if not any(t in x for x in ids.values()))
    wanted = [frequent, 2, missing, ids[min(ids)][0], 2]
    places = sorted((t, d, i) for t in set(wanted) for d, x in ids.items() for i, found in enumerate(x) if found == t)
    assert sorted(map(tuple, token_store.find_tokens(spark, path, wanted).collect())) == places
    counts = Counter(t for t, _, _ in places)
    assert {r.token: r.n for r in token_store.count_tokens(spark, path, wanted).collect()} == counts

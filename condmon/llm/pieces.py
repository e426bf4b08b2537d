"""SentencePiece BPE encoding and decoding with a model with byte fallback.

No piece holds a space after another character, so merges never cross from a
character to a following space. Each batch of texts is therefore cut into
words (with the spaces before them), every different word is encoded once, and
the ids are put together by text. All words are merged together on flat symbol
arrays: each round finds every word's best pair, merges its leftmost
occurrences, and drops the words in which no pair is left.

The result equals the library's ``encode`` followed by the end id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.flat import flat_bytes, ragged_index, row_slices
from condmon.llm.shipping import ship_package

#: Bytes of text whose different words are encoded together.
TEXT_TOGETHER = 1 << 20

#: Rank of pairs that don't merge.
_NONE = np.int32(2**31 - 1)
_SPACE = "▁"


class PieceModel:
    """Tables of one model: symbols, mergeable pairs and the bytes of each id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.end = model.eos_id()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [
            i
            for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        ids = {pieces[i]: i for i in plain}
        if len(byte_ids) != 256 or any(_SPACE in p.lstrip(_SPACE) for p in ids):
            raise ValueError("the model needs byte fallback and pieces with spaces only in front")
        if any(c not in ids for p in ids for c in p):
            raise ValueError("every character of a piece must be a piece")
        self.byte_ids = np.array(byte_ids, np.int64)
        #: Symbol of each character; those without a piece follow after all ids.
        self.symbol = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(_SPACE)]
        self.size = size
        self.shift = size + 0x110000
        # Better scores get smaller ranks; equal scores share one.
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        pairs = sorted(
            (ids[p[:k]] * self.shift + ids[p[k:]], order[model.get_score(i)], i)
            for p, i in ids.items()
            for k in range(1, len(p))
            if p[:k] in ids and p[k:] in ids
        )
        keys, ranks, merged = zip(*pairs)
        self.pair_keys = np.array(keys, np.int64)
        self.pair_ranks, self.pair_ids = np.array(ranks, np.int32), np.array(merged, np.int32)
        shown = np.empty(size, object)
        digits = np.empty(size, object)
        for i, piece in enumerate(pieces):
            shown[i] = piece.replace(_SPACE, " ").encode()
            digits[i] = str(i).encode()
            if model.is_control(i):
                shown[i] = b""
        for value, i in enumerate(byte_ids):
            shown[i] = bytes([value])
        shown[model.unk_id()] = " ⁇ ".encode()
        self.shown, self.digits = shown, digits
        self.control = np.array([model.is_control(i) for i in range(size)])
        self.spaced = np.array([p.startswith(_SPACE) for p in pieces])

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; pairs that don't merge get no rank."""
        key = left * np.int64(self.shift) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == key
        return np.where(found, self.pair_ranks[at], _NONE), self.pair_ids[at]


def _merge_all(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of all words until no pair remains; returns symbols and words."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    rank = np.full(len(symbols), _NONE)
    merged = np.zeros(len(symbols), np.int32)
    inner = np.flatnonzero(word[1:] == word[:-1])
    rank[inner], merged[inner] = model.pair(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lengths = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        over = best == _NONE
        if over.any():
            done.append((symbols[over], word[over]))
            left = ~over
            symbols, word, rank, merged, best = (x[left] for x in (symbols, word, rank, merged, best))
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        # Overlapping occurrences: every other one, from the left.
        fresh = np.concatenate([[True], np.diff(at) != 1])
        index = np.arange(len(at))
        at = at[(index - index[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
        at = at[_before_better(model, symbols, word, merged, best, at)]
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
        near = np.concatenate([moved, moved[moved > 0] - 1])
        inside = near[near + 1 < len(word)]
        inside = inside[word[inside] == word[inside + 1]]
        rank[near] = _NONE
        rank[inside], merged[inside] = model.pair(symbols[inside], symbols[inside + 1])
    if not done:
        return symbols, word
    symbols, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _before_better(model, symbols, word, merged, best, at) -> np.ndarray:
    """Which merges can be made at once with the same result as one by one.

    A merge may create a pair that is at least as good as the present one; then
    the merges to its right in that word wait for the next round.
    """
    own = word[at]
    alone = np.ones(len(at), bool)
    same = own[1:] == own[:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    if alone.all():
        return alone
    k = np.flatnonzero(~alone)
    p, w = at[k], own[k]
    new = merged[p]
    rank = np.full(len(k), _NONE)
    joined = np.concatenate([[False], (np.diff(p) == 2) & (w[1:] == w[:-1])])
    left = np.where(joined, np.concatenate([new[:1], new[:-1]]), symbols[np.maximum(p - 1, 0)])
    has = (p > 0) & (word[np.maximum(p - 1, 0)] == w)
    rank[has] = model.pair(left[has], new[has])[0]
    after = np.minimum(p + 2, len(word) - 1)
    has = (p + 2 < len(word)) & (word[after] == w)
    rank[has] = np.minimum(rank[has], model.pair(new[has], symbols[after[has]])[0])
    better = (rank <= best[p]).astype(np.int64)
    earlier = np.cumsum(better) - better
    first = np.concatenate([[True], w[1:] != w[:-1]])
    alone[k] = earlier == earlier[first][np.cumsum(first) - 1]
    return alone


def encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, one after another, and the ``n + 1`` offsets of the words."""
    data, at = flat_bytes(words)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(begins))
    symbols, word = _merge_all(model, model.symbol[chars], word)
    unknown = symbols >= model.size
    if unknown.any():
        char = symbols - model.size
        n = np.where(unknown, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
        raw = np.frombuffer("".join(map(chr, char[unknown].tolist())).encode(), np.uint8)
        is_byte = np.repeat(unknown, n)
        symbols, word = np.repeat(symbols, n), np.repeat(word, n)
        symbols[is_byte] = model.byte_ids[raw]
    return symbols.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))


def cut_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts (with a space in front) cut before each run of spaces and around newlines."""
    data, at = flat_bytes(texts)
    space, line = data == 32, data == 10
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    cut[1:-1] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    edges = np.flatnonzero(cut)
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers)
    return parts.dictionary_encode(), np.searchsorted(edges, at)


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """List of ids of each text, the end id last."""
    out, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for i, j in row_slices(texts, TEXT_TOGETHER):
        for ids, n in _encode_together(model, texts[i:j]):
            out.append(ids)
            lengths.append(n)
    offsets = np.concatenate(lengths).cumsum()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(out), pa.int32()))


def _encode_together(model: PieceModel, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of slices of the texts, and each text's number of ids."""
    texts = texts.fill_null("").cast(pa.large_string())
    texts = pc.replace_substring(texts, _SPACE, " ")
    blank = pc.equal(pc.binary_length(texts), 0)
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.if_else(blank, texts, pc.binary_join_element_wise(space, texts, nothing))
    parts, bounds = cut_words(texts)
    ids, at = encode_words(model, parts.dictionary)
    which = parts.indices.to_numpy(zero_copy_only=False)
    counts = np.diff(at)
    for i, j in row_slices(texts):
        own = which[bounds[i] : bounds[j]]
        n = counts[own]
        flat = ids[ragged_index(at[own], n)]
        ends = np.concatenate([[0], np.cumsum(n)])[bounds[i + 1 : j + 1] - bounds[i]]
        yield np.insert(flat, ends, model.end).astype(np.int32, copy=False), np.diff(ends, prepend=0) + 1


def decode_ids(model: PieceModel, ids: np.ndarray) -> bytes:
    """UTF-8 text of a list of ids, as the library's ``decode`` gives it."""
    data = b"".join(model.shown[ids].tolist())
    real = ids[~model.control[ids]]
    if len(real) and model.spaced[real[0]]:
        data = data[1:]
    return data.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    """The model at ``path``, loaded once per process."""
    return PieceModel(path)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: Column, path: str) -> Column:
    """Array of ids of a text column, the end id last. NULL counts as an empty text."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encode_texts(load(path), texts)

    return run(text)


def decode(ids: Column, path: str) -> Column:
    """Text of an array of ids; NULL gives an empty text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(path)
        for lists in batches:
            yield pa.array([decode_ids(model, x).decode() for x in id_arrays(lists)], pa.string())

    return run(ids)


def id_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row; NULL rows are empty."""
    values = lists.values.to_numpy(zero_copy_only=False)
    at = lists.offsets.to_numpy(zero_copy_only=False)
    for i, gone in enumerate(lists.is_null().to_pylist()):
        yield values[:0] if gone else values[at[i] : at[i + 1]]


def encode_documents(docs: DataFrame, model_path: str | None = None, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add the ids of ``text`` as column ``name``, replacing one of that name."""
    ship_package(docs.sparkSession)
    return docs.withColumn(name, encode(F.col(text), model_path or default_model()))


def digests(ids: Column, path: str | None = None) -> Column:
    """Number of ids, SHA-256 of the ids in decimal (one space between), and
    SHA-256 of the decoded text, for an array of ids."""
    path = path or default_model()

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(path)
        for lists in batches:
            rows = [
                (len(x), sha256(b" ".join(model.digits[x].tolist())).hexdigest(), sha256(decode_ids(model, x)).hexdigest())
                for x in id_arrays(lists)
            ]
            columns = zip(*rows) if rows else ((), (), ())
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return run(ids)

"""Token ids in compressed files that are searched without unpacking the text.

Documents are encoded in ascending id order. Each file row (a block) holds
whole documents as a wavelet matrix: one bit plane for each bit of a token's
place in the block's own alphabet. Ranks on the planes give the token at a
position, count a token up to a position and find its occurrences.
"""

from __future__ import annotations

import codecs
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, count, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from condmon.llm.flat import flat_bytes, ragged_index, range_hashes, row_slices
from condmon.llm.shipping import ship_package

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 22

BLOCK_TYPE = "part int, block int, tokens long, doc_ids binary, lengths binary, alphabet binary, planes array<binary>"


@dataclass
class WaveletMatrix:
    """A sequence of codes as bit planes, the highest bit first.

    Each plane is ordered by the bits above it: zeros first, then ones.
    """

    planes: list[np.ndarray]
    size: int

    @classmethod
    def build(cls, codes: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for level in reversed(range(bits)):
            bit = (codes & (1 << level)) != 0
            planes.append(np.packbits(bit, bitorder="little"))
            codes = np.concatenate([codes.compress(~bit), codes.compress(bit)])
        return cls(planes, len(codes))

    @cached_property
    def _ones(self) -> list[np.ndarray]:
        """For each plane the number of ones before each byte, and in all."""
        return [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]

    def _rank(self, level: int, i: np.ndarray) -> np.ndarray:
        """Number of ones before position ``i`` of a plane."""
        byte, rest = i >> 3, i & 7
        plane = self.planes[level]
        part = plane[np.minimum(byte, len(plane) - 1)] & ((1 << rest) - 1).astype(np.uint8)
        return self._ones[level][byte] + np.bitwise_count(part)

    def access(self, i: np.ndarray) -> np.ndarray:
        """Codes at positions ``i``."""
        i = np.asarray(i, np.int64)
        codes = np.zeros(len(i), np.int64)
        for level, plane in enumerate(self.planes):
            bit = plane[i >> 3] >> (i & 7) & 1
            ones = self._rank(level, i)
            codes = codes << 1 | bit
            i = np.where(bit == 1, self.size - self._ones[level][-1] + ones, i - ones)
        return codes

    def count(self, code: int, end: int | None = None) -> int:
        """How often ``code`` occurs before position ``end``."""
        first, last = self._range(code, self.size if end is None else end)
        return last - first

    def _range(self, code: int, end: int) -> tuple[int, int]:
        span = np.array([0, end], np.int64)
        for level in range(len(self.planes)):
            ones = self._rank(level, span)
            if code >> (len(self.planes) - 1 - level) & 1:
                span = self.size - self._ones[level][-1] + ones
            else:
                span = span - ones
        return int(span[0]), int(span[1])

    def occurrences(self, code: int) -> np.ndarray:
        """Ascending positions of ``code``, by selecting its bits plane by plane."""
        at = np.arange(*self._range(code, self.size))
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            if code >> (len(self.planes) - 1 - level) & 1:
                at = np.flatnonzero(bit)[at - (self.size - self._ones[level][-1])]
            else:
                at = np.flatnonzero(~bit)[at]
        return at

    def codes(self, dtype=np.uint16) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, dtype)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            zeros = self.size - int(np.count_nonzero(bit))
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[:zeros]
            above[np.flatnonzero(bit)] = out[zeros:] | dtype(1 << (len(self.planes) - 1 - level))
            out = above
        return out


@dataclass
class Block:
    """Some whole documents: their ids, numbers of tokens, and the tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def build(cls, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> Block:
        used = np.zeros(int(tokens.max()) + 1 if len(tokens) else 1, bool)
        used[tokens] = True
        alphabet = np.flatnonzero(used).astype(np.uint32)
        bits = max(1, int(max(len(alphabet) - 1, 1)).bit_length())
        codes = (np.cumsum(used) - 1).astype(np.uint16 if bits <= 16 else np.uint32)
        return cls(doc_ids, lengths, alphabet, WaveletMatrix.build(codes[tokens], bits))

    @classmethod
    def read(cls, row: dict) -> Block:
        planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
        parts = (np.frombuffer(row[k], t) for k, t in (("doc_ids", np.int64), ("lengths", np.int64), ("alphabet", np.uint32)))
        return cls(*parts, WaveletMatrix(planes, row["tokens"]))

    def row(self, part: int, block: int) -> dict:
        return {
            "part": part,
            "block": block,
            "tokens": self.matrix.size,
            "doc_ids": self.doc_ids.astype(np.int64).tobytes(),
            "lengths": self.lengths.astype(np.int64).tobytes(),
            "alphabet": self.alphabet.tobytes(),
            "planes": [p.tobytes() for p in self.matrix.planes],
        }

    def tokens(self) -> np.ndarray:
        """All tokens of the block."""
        return self.alphabet[self.matrix.codes(np.uint16 if len(self.matrix.planes) <= 16 else np.uint32)]

    def code(self, token: int) -> int | None:
        """Place of a token in the block's alphabet, if it occurs."""
        at = int(np.searchsorted(self.alphabet, token))
        return at if at < len(self.alphabet) and self.alphabet[at] == token else None

    def positions(self, token: int) -> np.ndarray:
        """Ascending positions of a token in the block."""
        code = self.code(token)
        return np.zeros(0, np.int64) if code is None else self.matrix.occurrences(code)


@lru_cache(maxsize=2)
def load(path: str) -> WordCache:
    """The tokenizer at ``path`` with its cache, loaded once per process."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(Tokenizer.from_file(path))


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _cut(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Offsets at which byte-level BPE always starts a new word.

    These are row starts, white space after a character that surely isn't any
    (ASCII, or two bytes from U+00C0 on), letters after such a single line
    break, and punctuation after a letter.
    """
    # Differences of bytes wrap around, so one comparison finds a range of them.
    space = (data == 32) | (data - 9 < 5)
    letter = (data | 32) - 97 < 26
    printed = data - 33 < 94
    mark = printed & ~letter & ~(data - 48 < 10) & (data != ord("'")) & (data != ord("<")) & (data != ord("|"))
    solid = printed
    solid[1:] |= (data[1:] > 127) & (data[:-1] - 0xC3 < 0xE0 - 0xC3)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & solid[:-1]
    cut[2:-1] |= cut[1:-2] & (data[1:-1] == 10) & letter[2:]
    cut[1:-1] |= mark[1:] & letter[:-1]
    cut[at] = True
    return np.flatnonzero(cut)


def _byte_chars() -> str:
    """The character by which byte-level BPE shows each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


_BYTE_CHARS = _byte_chars()
#: Latin or Cyrillic letters, perhaps after a blank. Byte-level BPE never cuts
#: such words before it looks for tokens.
_PLAIN = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
#: Plain words that are encoded as one text.
WORDS_TOGETHER = 128


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, and how many each text has."""
    lists = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(counts.sum())), counts


class WordCache:
    """Tokens of the words that this process has met, in flat arrays.

    The first bits of its hash say where a word is held; a later word with the
    same first bits takes its place.
    """

    SLOT_BITS = 22
    #: Tokens kept; beyond them the cache starts anew.
    TOKENS = 1 << 24

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer
        #: The same model for bytes shown as characters, with a word in each line.
        self.by_line = Tokenizer(tokenizer.model)
        self.by_line.pre_tokenizer = pre_tokenizers.Split(_BYTE_CHARS[10], "isolated")
        self.line_break = tokenizer.model.token_to_id(_BYTE_CHARS[10])
        self._clear()

    def _clear(self) -> None:
        slots = 1 << self.SLOT_BITS
        self.hashes, self.places = np.zeros(slots, np.uint64), np.zeros((slots, 2), np.int32)
        # No word of the first slot has this hash, as none of the others has 0.
        self.hashes[0] = ~np.uint64(0)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where in :attr:`ids` each word's tokens start, and how many there are."""
        if self.used > self.TOKENS:
            self._clear()
        data, at = flat_bytes(words)
        own = range_hashes(data, at[:-1], at[1:])
        slots = (own >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != own)
        new = words.take(pa.array(missing))
        plain = pc.match_substring_regex(new, _PLAIN)
        other = pc.invert(plain)
        missing = np.concatenate([missing[m.to_numpy(zero_copy_only=False)] for m in (plain, other)])
        each = new.filter(other).to_numpy(zero_copy_only=False).tolist()
        found = [self._encode_plain(new.filter(plain)), _encode(self.tokenizer, each)]
        ids, counts = (np.concatenate(x) for x in zip(*found))
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, np.uint32)])
        self.ids[self.used : end] = ids
        places = self.places[slots].astype(np.int64)
        places[missing] = np.stack([self.used + np.cumsum(counts) - counts, counts], axis=1)
        self.hashes[slots[missing]], self.places[slots[missing]] = own[missing], places[missing]
        self.used = end
        return places[:, 0], places[:, 1]

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of plain words, and how many each has, from many words at once."""
        data, at = flat_bytes(words)
        text, _ = codecs.charmap_decode(np.insert(data, at[1:], ord("\n")).tobytes(), "strict", _BYTE_CHARS)
        # Each byte became one character, and each word got a line break.
        edges = (at + np.arange(len(at)))[[*range(0, len(words), WORDS_TOGETHER), len(words)]].tolist()
        ids, _ = _encode(self.by_line, [text[i:j] for i, j in pairwise(edges)])
        breaks = ids == self.line_break
        return ids[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1


def encode_texts(cache: WordCache, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: all tokens, and the number of each text's tokens.

    Every different word is encoded once.
    """
    data, at = flat_bytes(texts)
    edges = _cut(data, at)
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
    starts, counts = cache.encode(parts.dictionary)
    which = parts.indices.to_numpy(zero_copy_only=False)
    bounds = np.searchsorted(edges, at)
    for i, j in row_slices(texts):
        own = which[bounds[i] : bounds[j]]
        n = counts[own]
        ends = np.concatenate([[0], np.cumsum(n)])[bounds[i + 1 : j + 1] - bounds[i]]
        yield np.insert(cache.ids[ragged_index(starts[own], n)], ends, end_id), np.diff(ends, prepend=0) + 1


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the tokens of all documents, in ascending id order, as files in ``path``.

    Each document ends with ``end_id``; a NULL text counts as empty. The folder
    must not exist yet.
    """
    ship_package(docs.sparkSession)
    tokenizer_path = tokenizer_path or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def block() -> pa.RecordBatch:
            row = Block.build(*(np.concatenate(x) for x in zip(*held))).row(part, number)
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            ids, done = batch.column(0).to_numpy(), 0
            for tokens, lengths in encode_texts(load(tokenizer_path), batch.column(1), end_id):
                held.append((ids[done : done + len(lengths)], lengths, tokens))
                done += len(lengths)
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("tokens", pa.int64())]
        + [(c, pa.binary()) for c in ("doc_ids", "lengths", "alphabet")]
        + [("planes", pa.list_(pa.binary()))]
    )
    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, BLOCK_TYPE).write.option("compression", "zstd").parquet(path)


def read_documents(spark, path: str) -> DataFrame:
    """Read token files: for each document its id, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its
    tokens as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    files = spark.read.schema(BLOCK_TYPE).parquet(path)
    order = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "block", "tokens").select(
        "part", "block", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("begin")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                block = Block.read(row)
                data = memoryview(block.tokens().astype("<u4")).cast("B")
                ends = np.cumsum(block.lengths)
                crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - block.lengths).tolist(), ends.tolist())]
                n = len(ends)
                columns = [np.full(n, row["part"], np.int32), np.full(n, row["block"], np.int32)]
                columns += [block.doc_ids, ends - block.lengths, block.lengths, np.array(crcs, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"]
    found = files.mapInArrow(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Block.read(batch.slice(k, 1).to_pylist()[0])


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of a few ``tokens`` occurs in token files: ``token`` and ``n``.

    Tokens that don't occur have no row. Only ranks are read; no text is unpacked.
    """
    ship_package(spark)
    wanted = sorted(set(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = [(t, block.matrix.count(code)) for t in wanted if (code := block.code(t)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["token", "n"])

    files = spark.read.schema(BLOCK_TYPE).parquet(path)
    return files.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Each occurrence of a few ``tokens`` in token files: ``token``, ``doc_id`` and
    ``place``, the number of tokens before it in the document."""
    ship_package(spark)
    wanted = sorted(set(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ends = np.cumsum(block.lengths)
            for token in wanted:
                at = block.positions(token)
                doc = np.searchsorted(ends, at, side="right")
                columns = [np.full(len(at), token), block.doc_ids[doc], at - (ends - block.lengths)[doc]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "doc_id", "place"])

    return spark.read.schema(BLOCK_TYPE).parquet(path).mapInArrow(run, "token long, doc_id long, place long")

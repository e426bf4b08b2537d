"""Log probabilities of texts by a small causal self-attention model in numpy.

Texts are lower-cased (A-Z) words and an end. Words become subword ids of a
byte-level BPE tokenizer. The most frequent ids are the model's symbols; all
others share one symbol, within which they keep their frequency in the training
texts. So every id has a probability, and all of them sum to 1.

One attention layer reads windows of symbols. Windows overlap: each but the
first of a text scores only its last ``STRIDE`` symbols, with those before as
context, so every id is scored once. A symbol's probability is that of its class
times that within the class; both start from how often symbols follow each other
in all training texts, and attention to the earlier ones corrects them. The
attention weights are learned from all training texts too, in many tasks at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.flat import FOLD, flat_bytes, ragged_index, row_slices, words
from condmon.llm.shipping import ship_package
from condmon.llm.stored import stored
from condmon.llm.token_store import default_tokenizer, encode_texts, load

#: Classes, and symbols in each. They are equally many, so that both levels lie in one array.
CLASSES, INNER = 48, 48
#: The last symbol stands for all ids without one of their own.
SYMBOLS = CLASSES * INNER
START = SYMBOLS
WINDOW = 16
STRIDE = 12
WIDTH = 16
WINDOWS_TOGETHER = 1024
#: Places worked on at once, so that all their numbers stay in the processor's cache.
BLOCK = 1024
#: Rounds of learning, after each of which the weights of all tasks are averaged.
#: Each round reads its own share of the training documents.
ROUNDS = 4


def subwords(texts: pa.Array, tokenizer_path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: ids of their lower-cased words and an end, and
    each text's number of ids."""
    cache = load(tokenizer_path)
    end = cache.tokenizer.token_to_id("<|endoftext|>")
    data, at = flat_bytes(texts)
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(FOLD[data])])
    yield from encode_texts(cache, folded, end)


def choose_symbols(counts: np.ndarray) -> np.ndarray:
    """Symbol of each id: the most frequent ids get their own, most frequent first."""
    symbol = np.full(len(counts), SYMBOLS - 1, np.int64)
    head = np.argsort(-counts, kind="stable")[: SYMBOLS - 1]
    symbol[head] = np.arange(len(head))
    return symbol


@dataclass
class AttentionModel:
    """Symbols and their order in texts, ids within symbols, and attention weights.

    ``class_bits`` and ``inner_bits`` hold base-2 log probabilities of a class, and
    of a symbol in its class, after each symbol. The latter come class by class, as
    they are read. ``inside`` holds the log10 probability of an id in its symbol.
    """

    symbol: np.ndarray
    inside: np.ndarray
    class_bits: np.ndarray
    inner_bits: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, symbol: np.ndarray, ids: np.ndarray, pairs: np.ndarray, seed: int = 3) -> AttentionModel:
        """An untrained model from how often ids occur and symbols follow each other."""
        smoothed = ids + 1.0
        inside = np.log10(smoothed / np.bincount(symbol, smoothed, SYMBOLS)[symbol])
        alone = np.bincount(symbol, smoothed, SYMBOLS) + 1e-3
        trust = 5.0
        chance = (pairs + trust * alone / alone.sum()) / (pairs.sum(axis=1, keepdims=True) + trust)
        chance = chance.reshape(SYMBOLS + 1, CLASSES, INNER)
        of_class = chance.sum(axis=2)
        rng = np.random.default_rng(seed)
        shapes = {"embed": (SYMBOLS + 1, WIDTH), "place": (WINDOW, WIDTH)}
        shapes |= {k: (WIDTH, WIDTH) for k in ("query", "key", "value")}
        weights = {k: (rng.normal(size=s) * 0.3).astype(np.float32) for k, s in shapes.items()}
        weights["class"] = np.zeros((WIDTH, CLASSES), np.float32)
        weights["inner"] = np.zeros((CLASSES, WIDTH, INNER), np.float32)
        inner = np.log2(chance / of_class[:, :, None]).astype(np.float32)
        inner = np.ascontiguousarray(inner.transpose(1, 0, 2))
        return cls(symbol, inside, np.log2(of_class).astype(np.float32), inner, weights)

    @cached_property
    def class_base(self) -> np.ndarray:
        """Natural log probability of each class (column) after each symbol."""
        return self.class_bits / _BITS

    @cached_property
    def inner_base(self) -> np.ndarray:
        """Natural log probability of each symbol in its class, by the symbol before and the class."""
        return self.inner_bits.transpose(1, 0, 2) / _BITS

    def linking(self) -> np.ndarray:
        """The matrix between two places in their link: queries times keys."""
        return self.weights["query"] @ self.weights["key"].T * _SCALE

    def forward(self, windows: np.ndarray, skip: int = 0) -> dict[str, np.ndarray]:
        """Attention over windows of symbols; each place sees itself and what is before.

        The first ``skip`` places are seen by the others, but have no result themselves.
        """
        x = _rows(self.weights["embed"], windows)
        x += self.weights["place"]
        turned = np.ascontiguousarray(x.transpose(0, 2, 1))  # products with small transposed views are slow
        asking = (x.reshape(-1, WIDTH) @ self.linking()).reshape(x.shape)
        links = asking[:, skip:] @ turned
        np.minimum(links, _HIGHEST[skip:], out=links)
        np.exp(links, out=links)
        links /= _spread_sums(links)
        # Values are weighted sums of places, so the sums come first.
        seen = links @ x
        hidden = (seen.reshape(-1, WIDTH) @ self.weights["value"]).reshape(seen.shape)
        hidden += x[:, skip:]
        return {"x": x, "turned": turned, "asking": asking, "links": links, "seen": seen, "hidden": hidden}

    def attend(self, windows: np.ndarray, skip: int = 0) -> list[dict[str, np.ndarray]]:
        """Results of :meth:`forward` for any number of windows, block by block."""
        return [self.forward(part, skip) for part in _parts(windows)]

    def log_chances(self, hidden: np.ndarray, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target symbol."""
        order = _by_class(before, target)
        total = np.empty((2, len(target)), np.float32)
        for rows, _, bits, places in self.logits(_rows(hidden, order), before[order], target[order]):
            found = total[:, rows]
            found[:] = bits.reshape(-1).take(places, mode="clip")
            found -= np.log2(_raised(bits))
        result = np.empty(len(target), np.float32)
        result[order] = (total[0] + total[1]) / _BITS
        return result

    def logits(
        self, hidden: np.ndarray, before: np.ndarray, target: np.ndarray
    ) -> Iterator[tuple[slice, list[tuple[int, slice]], np.ndarray, np.ndarray]]:
        """Base-2 logits of all classes and of the symbols in the target's class, for blocks of rows.

        Rows must be sorted by the target's class. Comes with each block's rows, its
        classes with their rows in it, and where the targets are in the logits.
        No logit is far above 0.
        """
        of = target // INNER
        after, inner = of * (SYMBOLS + 1) + before, target - of * INNER
        ends = [0, *np.cumsum(np.bincount(of, minlength=CLASSES)).tolist()]
        by_class, by_symbol = self.weights["class"], self.weights["inner"]
        table = self.inner_bits.reshape(-1, INNER)
        # Logits are log probabilities plus products, which can't exceed the product of both lengths.
        longest = max(np.einsum("...ij,...ij->...j", w, w).max() for w in (by_class, by_symbol))
        by_class, by_symbol = by_class * _BITS, by_symbol * _BITS
        for i in range(0, len(target), BLOCK):
            rows = slice(i, min(i + BLOCK, len(target)))
            n = rows.stop - i
            classes = range(int(of[i]), int(of[rows.stop - 1]) + 1)
            spans = [(k, slice(max(ends[k] - i, 0), min(ends[k + 1] - i, n))) for k in classes if ends[k] < ends[k + 1]]
            near = hidden[rows]
            bits = np.empty((2, n, INNER), np.float32)
            np.matmul(near, by_class, out=bits[0])
            for k, span in spans:
                np.matmul(near[span], by_symbol[k], out=bits[1, span])
            bits[0] += _rows(self.class_bits, before[rows])
            bits[1] += _rows(table, after[rows])
            if not longest * ((near * near) @ _ONES[:WIDTH]).max() < 60**2:
                bits -= bits.max(axis=2, keepdims=True)
            places = np.arange(0, bits.size, INNER).reshape(2, n)
            places[0] += of[rows]
            places[1] += inner[rows]
            yield rows, spans, bits, places

    def score(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, given all ids and how many each text has."""
        # The start symbol stands before each text.
        begins = np.cumsum(counts) - counts
        inputs, targets = _windows(self.symbol[ids], begins)
        begins = begins + np.arange(len(counts))
        windows = 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0)
        text = np.repeat(np.arange(len(counts)), windows)
        number = ragged_index(np.zeros(len(counts), np.int64), windows)
        logs = np.zeros(len(text))
        # First windows score all their ids, later ones their last STRIDE.
        for group, skip in ((np.flatnonzero(number == 0), 0), (np.flatnonzero(number > 0), WINDOW - STRIDE)):
            for i in range(0, len(group), WINDOWS_TOGETHER):
                k = group[i : i + WINDOWS_TOGETHER]
                at = number[k] * STRIDE
                there = np.arange(skip, WINDOW) < (counts[text[k]] - at)[:, None]
                at += begins[text[k]]
                seen = inputs[at]
                hidden = np.concatenate([f["hidden"] for f in self.attend(seen, skip)])
                found = self.log_chances(hidden[there], seen[:, skip:][there], targets[at][:, skip:][there])
                logs[k] = np.bincount(np.repeat(np.arange(len(k)), there.sum(axis=1)), found, len(k))
        total = np.bincount(text, logs, len(counts)) / np.log(10)
        return total + np.bincount(np.repeat(np.arange(len(counts)), counts), self.inside[ids], len(counts))


#: No place sees a later one; the others' links are kept from growing too large.
_HIGHEST = np.where(np.tri(WINDOW, dtype=bool), 60, -np.inf).astype(np.float32)
_SCALE = np.float32(WIDTH**-0.5)
#: Base-2 logarithms, whose powers are faster, per natural one.
_BITS = np.float32(np.log2(np.e))
#: Sums of rows are products with ones, which is faster than adding up short rows.
_ONES = np.ones(max(WINDOW, WIDTH, INNER), np.float32)
_SQUARE = np.ones((WINDOW, WINDOW), np.float32)


def _rows(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table[at]`` for places that surely exist, which is faster unchecked."""
    return table.take(at, axis=0, mode="clip")


def _windows(symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows from every place of some texts, with a start before each text, and the symbols that follow each place.

    Windows at the end of a text go on in the next one; no place sees what is after it.
    """
    inputs = np.append(np.insert(symbols, begins, START), np.zeros(WINDOW, np.int64))
    return sliding_window_view(inputs[:-1], WINDOW), sliding_window_view(inputs[1:], WINDOW)


def _parts(windows: np.ndarray) -> Iterator[np.ndarray]:
    """The windows in blocks of about ``BLOCK`` places."""
    for i in range(0, len(windows), BLOCK // WINDOW):
        yield windows[i : i + BLOCK // WINDOW]


def _spread_sums(links: np.ndarray) -> np.ndarray:
    """The sum of each row, at all places of the row."""
    return (links.reshape(-1, WINDOW) @ _SQUARE).reshape(links.shape)


def _by_class(before: np.ndarray, target: np.ndarray) -> np.ndarray:
    """An order by the target's class, and roughly by the symbol before, so that tables are read in order."""
    return np.argsort((target // INNER * 1024 + (before >> 2)).astype(np.uint16), kind="stable")


def _raised(bits: np.ndarray) -> np.ndarray:
    """Turn logits into powers of 2; returns the sum of each row."""
    np.exp2(bits, out=bits)
    return (bits.reshape(-1, INNER) @ _ONES[:INNER]).reshape(bits.shape[:2])


def train(
    model: AttentionModel, slices: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.02, batch: int = 768, seed: int = 4
) -> int:
    """Fit the weights by Adam to every id of the texts, once; returns how many ids.

    Each slice holds the ids of some texts, and how many each text has. Windows
    of a slice are taken in random order.
    """
    rng = np.random.default_rng(seed)
    # All weights lie in one array, so that a step is a few operations on it.
    w = np.concatenate([v.reshape(-1) for v in model.weights.values()])
    ends = np.cumsum([v.size for v in model.weights.values()])
    parts = zip(model.weights.items(), np.split(w, ends[:-1]))
    model.weights = {k: part.reshape(v.shape) for (k, v), part in parts}
    mean, square = np.zeros_like(w), np.zeros_like(w)
    step = learned = 0
    for ids, counts in slices:
        learned += len(ids)
        begins = np.cumsum(counts) - counts
        inputs, targets = _windows(model.symbol[ids], begins)
        begins = begins + np.arange(len(counts))
        windows = -(-counts // WINDOW)
        text = np.repeat(np.arange(len(counts)), windows)
        first = begins[text] + ragged_index(np.zeros(len(counts), np.int64), windows) * WINDOW
        last = (begins + counts)[text]
        order = rng.permutation(len(first))
        for i in range(0, len(order), batch):
            k = order[i : i + batch]
            there = np.arange(WINDOW) < (last[k] - first[k])[:, None]
            step += 1
            found = _gradients(model, inputs[first[k]], there, targets[first[k]][there])
            g = np.concatenate([found[k].reshape(-1) for k in model.weights])
            mean *= 0.9
            mean += 0.1 * g
            g *= g
            g *= 0.01
            square *= 0.99
            square += g
            change = np.sqrt(square, out=g)
            change *= (1 - 0.99**step) ** -0.5
            change += 1e-8
            np.divide(mean, change, out=change)
            change *= rate / (1 - 0.9**step)
            w -= change
    return learned


def _gradients(model: AttentionModel, windows: np.ndarray, there: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean loss over the places of the windows that are ``there``."""
    w = model.weights
    gradients = {k: np.zeros_like(v) for k, v in w.items()}
    attended = model.attend(windows)
    places = np.flatnonzero(there)
    before = windows.reshape(-1)[places]
    order = _by_class(before, target)
    places = places[order]
    hidden = _rows(np.concatenate([f["hidden"] for f in attended]).reshape(-1, WIDTH), places)
    # One row more, of zeros, for places that aren't there.
    errors = np.zeros((len(places) + 1, WIDTH), np.float32)
    for rows, spans, bits, at in model.logits(hidden, before[order], target[order]):
        # Probabilities less 1 at the target, over the number of places.
        bits *= (1 / (len(places) * _raised(bits)))[..., None]
        bits.reshape(-1)[at] -= np.float32(1 / len(places))
        of_class, within = bits
        near, own = hidden[rows], errors[rows]
        gradients["class"] += near.T @ of_class
        for k, span in spans:
            np.matmul(within[span], w["inner"][k].T, out=own[span])
            gradients["inner"][k] += near[span].T @ within[span]
        own += of_class @ w["class"].T
    row = np.full(windows.size, len(places))
    row[places] = np.arange(len(places))
    back = _rows(errors, row.reshape(windows.shape))
    of_linking = np.zeros((WIDTH, WIDTH), np.float32)
    linking, value = model.linking().T.copy(), w["value"].T.copy()
    for f, own in zip(attended, _parts(back)):
        flat = own.reshape(-1, WIDTH)
        gradients["value"] += f["seen"].reshape(-1, WIDTH).T @ flat
        seen = (flat @ value).reshape(own.shape)
        links = seen @ f["turned"]
        links *= f["links"]
        links -= f["links"] * _spread_sums(links)
        asking = (links @ f["x"]).reshape(-1, WIDTH)
        of_linking += f["x"].reshape(-1, WIDTH).T @ asking
        own += (asking @ linking).reshape(own.shape)
        own += links.transpose(0, 2, 1) @ f["asking"]
        own += f["links"].transpose(0, 2, 1) @ seen
    gradients["query"] = of_linking @ w["key"] * _SCALE
    gradients["key"] = of_linking.T @ w["query"] * _SCALE
    symbols = windows.reshape(-1).astype(np.uint16)
    order = np.argsort(symbols, kind="stable")
    new = np.flatnonzero(np.diff(symbols[order], prepend=np.uint16(START + 1)))
    gradients["embed"][symbols[order[new]]] = np.add.reduceat(_rows(back.reshape(-1, WIDTH), order), new)
    gradients["place"] = (_ONES[:1].repeat(len(windows)) @ back.reshape(len(windows), -1)).reshape(WINDOW, WIDTH)
    return gradients


def add_ids(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Replace the text by column ``ids``: its subword ids, 4 bytes each."""
    ship_package(docs.sparkSession)
    path = tokenizer_path or default_tokenizer()

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (x for ids, n in subwords(texts, path) for x in np.split(ids, np.cumsum(n)[:-1]))
            yield pa.array([x.astype(np.uint32).tobytes() for x in rows], pa.binary())

    return docs.withColumn("ids", run(F.col(text_col))).drop(text_col)


def _together(rows: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of a column of ids: all ids, and how many each row has."""
    rows = rows.cast(pa.large_binary())
    at = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset : rows.offset + len(rows) + 1]
    ids = np.frombuffer(rows.buffers()[2], np.uint32, at[-1] // 4)
    i = 0
    while i < len(rows):
        j = max(i + 1, int(np.searchsorted(at, at[i] + (4 << 20), side="right")) - 1)
        yield ids[at[i] // 4 : at[j] // 4], np.diff(at[i : j + 1]) // 4
        i = j


def _sums(encoded: DataFrame, totals: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray]) -> np.ndarray:
    """Sum of the whole numbers that ``totals`` finds for the texts of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = totals(s for batch in batches for s in _together(batch.column(0)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    # One row for each place at most.
    found = encoded.select("ids").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    place, n = (found[c].to_numpy() for c in ("place", "n"))
    total = np.zeros(place.max(initial=-1) + 1, np.int64)
    total[place] = n
    return total


def _padded(values: np.ndarray, size: int) -> np.ndarray:
    return np.pad(values, (0, max(size - len(values), 0)))


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs."""

    def totals(slices: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        alone = np.zeros(1 << 16, np.int64)
        for ids, _ in slices:
            alone += np.bincount(ids, minlength=len(alone))
        return alone

    return _padded(_sums(encoded, totals), 1 << 16)


def count_pairs(encoded: DataFrame, symbol: np.ndarray) -> np.ndarray:
    """How often each symbol (column) follows each other one or the start (row)."""

    def totals(slices: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        pairs = np.zeros((SYMBOLS + 1) * SYMBOLS, np.int64)
        for ids, n in slices:
            found = symbol[ids]
            before = np.concatenate([[START], found[:-1]])
            before[np.cumsum(n) - n] = START
            pairs += np.bincount(before * SYMBOLS + found, minlength=len(pairs))
        return pairs

    return _padded(_sums(encoded, totals), (SYMBOLS + 1) * SYMBOLS).reshape(SYMBOLS + 1, SYMBOLS)


@dataclass
class SentModel:
    """A model for tasks: its large tables travel once, and each new set of weights alone."""

    tables: Broadcast
    weights: dict[str, np.ndarray]

    @property
    def value(self) -> AttentionModel:
        return replace(self.tables.value, weights=self.weights)


def averaged_weights(encoded: DataFrame, model: SentModel, rate: float) -> dict[str, np.ndarray]:
    """Train a copy of the model in each task, on all its texts; the mean of their
    weights, in which each task counts by its number of ids."""
    # Sums of whole numbers don't depend on the order of the tasks.
    scale = 1024

    def totals(slices: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        own = replace(model.value, weights={k: v.copy() for k, v in model.weights.items()})
        n = train(own, slices, rate)
        flat = np.concatenate([v.reshape(-1) for v in own.weights.values()]).astype(np.float64)
        return np.append(n, np.rint(flat * n * scale).astype(np.int64))

    shapes = {k: v.shape for k, v in model.weights.items()}
    ends = np.cumsum([v.size for v in model.weights.values()])
    total = _padded(_sums(encoded, totals), ends[-1] + 1)
    if not total[0]:
        return model.weights
    parts = np.split((total[1:] / (total[0] * scale)).astype(np.float32), ends[:-1])
    return {k: part.reshape(shape) for (k, shape), part in zip(shapes.items(), parts)}


def learn(encoded: DataFrame, id_col: str = "doc_id") -> SentModel:
    """Fit a model to the column ``ids`` of :func:`add_ids`, from all rows."""
    ship_package(encoded.sparkSession)
    ids = count_ids(encoded)
    symbol = choose_symbols(ids)
    start = AttentionModel.start(symbol, ids, count_pairs(encoded, symbol))
    model = SentModel(encoded.sparkSession.sparkContext.broadcast(start), start.weights)
    for k in range(ROUNDS):
        share = encoded.where(F.pmod(F.xxhash64(id_col), F.lit(ROUNDS)) == k)
        model = replace(model, weights=averaged_weights(share, model, 0.02 * (1 - k / ROUNDS)))
    return model


def score(ids: Column, model: SentModel) -> Column:
    """Log10 probability of a text from its ids."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            own = model.value
            parts = [own.score(found, n) for found, n in _together(rows)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return run(ids)


#: Stands for the end of a text among hashes of words.
END = 0
#: Words whose probabilities travel to all tasks; the others are joined.
COMMON_WORDS = 1 << 19
_SLOT_BITS = 21


class CommonWords:
    """Log probabilities of the most frequent words, found by the first bits of their hashes.

    Of words with the same first bits only the most frequent one is held.
    """

    def __init__(self, hashes: np.ndarray, logs: np.ndarray):
        """Words come with the most frequent one first."""
        self.hashes, self.logs = np.zeros(1 << _SLOT_BITS, np.uint64), np.full(1 << _SLOT_BITS, np.nan)
        slots, first = np.unique(self._slots(hashes), return_index=True)
        self.hashes[slots], self.logs[slots] = hashes[first], logs[first]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Log probability of each word, or NaN for words that aren't held."""
        slots = self._slots(hashes)
        return np.where(self.hashes.take(slots) == hashes, self.logs.take(slots), np.nan)


def _word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """How often (``c``) each ``word`` (its hash) occurs, with one end for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            hashes = [words(texts[i:j]).hashes for i, j in row_slices(texts)]
            hashes.append(np.full(len(texts), END, np.uint64))
            found = pa.array(np.concatenate(hashes).view(np.int64)).value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "c"])

    return docs.select(text_col).mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _least_common(counts: DataFrame) -> int:
    """The least count for which no more than ``COMMON_WORDS`` words occur as often."""
    # One row for each different count, of which there are few.
    found = counts.groupBy("c").count().toArrow()
    c, n = (found[k].to_numpy().astype(np.int64) for k in ("c", "count"))
    order = np.argsort(-c)
    left_out = c[order][np.cumsum(n[order]) > COMMON_WORDS]
    return int(left_out[0]) + 1 if len(left_out) else 0


def unigram_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add-one unigram log10 probabilities, from the rows that aren't ``held_out``.

    A text is its lower-cased words and one end. Returns the id, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens`` and
    ``base_score``. Tasks add up the most frequent words of each text on their
    own; only rarer ones travel, to be joined with their counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stored(_word_counts(docs.where(~held_out), text_col), "word-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("N"), F.count("c").alias("V")).first()
    tokens, different = total["N"], total["V"]
    log = F.log10((F.coalesce("c", F.lit(0)) + 1) / F.lit(float(tokens + different + 1)))
    most = counts.where(F.col("c") >= _least_common(counts)).select("word", log.alias("log")).toArrow()
    hashes, logs = most["word"].to_numpy().astype(np.int64).view(np.uint64), most["log"].to_numpy().astype(np.float64)
    order = np.lexsort([hashes, -logs])
    common = spark.sparkContext.broadcast(CommonWords(hashes[order], logs[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            for i, j in row_slices(texts):
                found = words(texts[i:j])
                n = j - i
                hashes = np.append(found.hashes, np.full(n, END, np.uint64))
                rows = np.append(found.rows, np.arange(n))
                logs = common.value.find(hashes)
                rare = np.isnan(logs)
                known = np.bincount(rows[~rare], minlength=n)
                score = np.bincount(rows, np.where(rare, 0, logs), n)
                word = pa.array(np.append(np.zeros(n, np.int64), hashes[rare].view(np.int64)), mask=np.arange(n + rare.sum()) < n)
                columns = [pa.array(np.append(ids[i:j], ids[i:j][rows[rare]])), word]
                columns += [pa.array(np.append(x, np.zeros(rare.sum(), x.dtype))) for x in (known, score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "word", "known", "score"])

    # One row for each text's common words together, without a word, and one for each rarer word in it.
    found = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc long, word long, known long, score double")
    rarer = F.col("word").isNotNull()
    counts = counts.withColumnRenamed("word", "_word")
    # Rows without a word match nothing; dealt by their text, they don't meet in one task.
    same = (F.coalesce("word", F.xxhash64("doc")) == F.col("_word")) & rarer
    return (
        found.join(counts, same, "left")
        .groupBy(F.col("doc").alias(id_col))
        .agg(
            F.sum(F.when(rarer, 1).otherwise(F.col("known"))).alias("n_tokens"),
            F.sum(F.when(rarer, F.col("c").isNotNull().cast("long")).otherwise(F.col("known"))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.when(rarer, log).otherwise(F.col("score"))).alias("base_score"),
        )
    )

"""Language of a text by error-correcting output codes.

Each language has a codeword of -1 and 1. Logistic classifiers on hashed byte
trigrams predict one bit of it each. The language whose codeword causes the
smallest logistic loss is chosen; a text for which another codeword is almost
as near is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.flat import FOLD, flat_bytes, row_slices
from condmon.llm.shipping import ship_package

BUCKETS = 4096
#: About so many documents of each language are learned from, chosen by a hash of
#: their ids.
DOCUMENTS_PER_LANGUAGE = 600
#: What a text without letters gets.
UNDETERMINED = "und"

_LETTER = np.zeros(256, np.uint8)
_LETTER[[*range(97, 123), *range(128, 256)]] = 1


def trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For slices of the texts: square roots of the shares of their trigrams.

    A-Z are lower-cased, and all ASCII characters other than letters are one
    character that separates words.
    """
    for i, j in row_slices(texts):
        data, at = flat_bytes(texts[i:j])
        codes = (FOLD[data] * _LETTER[FOLD[data]]).astype(np.uint32)
        out = np.zeros((j - i, BUCKETS), np.float32)
        if len(codes) > 2:
            code = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
            place = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
            row = np.repeat(np.arange(j - i), np.diff(at))[: len(place)]
            whole = (row == np.repeat(np.arange(j - i), np.diff(at))[2:]) & ((codes[:-2] | codes[1:-1] | codes[2:]) > 0)
            out = np.bincount(row[whole] * BUCKETS + place[whole], minlength=(j - i) * BUCKETS).reshape(j - i, -1)
        yield np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of -1 and 1 for each language; of 200 seeded codes the one whose
    two nearest rows differ most."""
    if languages == 1:
        return np.ones((1, 1))
    bits = 15 + 2 * int(np.ceil(np.log2(languages)))
    rng = np.random.default_rng(seed)
    best, widest = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        one_sided = np.abs(code.sum(axis=0)) == languages
        code[0, one_sided] *= -1
        apart = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and a weight per trigram bucket and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the likeliest language, its probability, and that of the second."""
        if not self.languages:
            return np.zeros(len(shares), np.int64), np.zeros(len(shares)), np.zeros(len(shares))
        margins = shares @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        ordered = np.sort(chance, axis=1)
        second = ordered[:, -2] if chance.shape[1] > 1 else np.zeros(len(best))
        return best, ordered[:, -1], second


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
    """Train the classifiers of all bits together, each language with equal weight."""
    code = codewords(len(languages)).astype(np.float32)
    target = code[labels]
    importance = (1 / np.bincount(labels, minlength=len(languages)) / len(languages)).astype(np.float32)[labels][:, None]
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        slope = -target / (1 + np.exp(np.clip(target * (shares @ weights + bias), -30, 30))) * importance
        speed = 0.9 * speed - 8.0 * (shares.T @ slope + 1e-5 * weights)
        bias_speed = 0.9 * bias_speed - 1.0 * slope.sum(axis=0)
        weights += speed
        bias += bias_speed
    return LanguageModel(languages, code, weights, bias)


def _packed(text: Column) -> Column:
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([x.astype(np.float16).tobytes() for part in trigrams(texts) for x in part], pa.binary())

    return run(text)


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages of ``docs``; rows without text or language don't count.

    Up to ``DOCUMENTS_PER_LANGUAGE`` documents of each language are learned from,
    about, chosen by a hash of their ids. The number of languages must be small.
    Without any, every text is undetermined.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = F.pmod(F.xxhash64(id_col), F.lit(1 << 32)) / F.lit(float(1 << 32))
    sizes = known.groupBy(F.col(lang_col).alias("_lang")).count()
    chosen = known.select(id_col, F.col(lang_col).alias("_lang"), share.alias("_share")).join(sizes, "_lang")
    chosen = chosen.where(F.col("_share") * F.col("count") < DOCUMENTS_PER_LANGUAGE).select(id_col, "_lang")
    rows = (
        docs.select(id_col, text_col)
        .join(F.broadcast(chosen), id_col)
        .select(id_col, "_lang", _packed(F.col(text_col)).alias("shares"))
        .collect()
    )
    if not rows:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    rows.sort(key=lambda r: r[0])
    languages = sorted({r["_lang"] for r in rows})
    shares = np.stack([np.frombuffer(r["shares"], np.float16) for r in rows]).astype(np.float32)
    return fit(shares, np.array([languages.index(r["_lang"]) for r in rows]), languages)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, at = flat_bytes(texts)
    ascii_letters = np.concatenate([[0], np.cumsum((FOLD[data] >= 97) & (FOLD[data] <= 122))])
    found = ascii_letters[at[1:]] > ascii_letters[at[:-1]]
    for i in np.flatnonzero(~found & (np.diff(at) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return found


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", close: float = 0.2) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``ambiguous`` (another
    language is less than ``close`` behind), replacing such columns.

    A text that is NULL or has no letter gets ``und``, score 0, and is ambiguous.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*sent.value.languages, UNDETERMINED], object)
        for texts in batches:
            parts = [sent.value.predict(x) for x in trigrams(texts)]
            best, score, second = (np.concatenate(x) if parts else np.zeros(0) for x in (zip(*parts) if parts else ((), (), ())))
            known = _has_letter(texts)
            best = np.where(known, best, len(names) - 1).astype(np.int64)
            columns = [pa.array(names[best], pa.string()), pa.array(score * known), pa.array(~known | (score - second < close))]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*others, run(F.col(text_col)).alias("_found")).select(*others, "_found.*")

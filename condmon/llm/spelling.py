"""Groups spelling variants: words that one inserted, deleted or replaced
character turns into each other.

One edit changes the letter counts of a word by at most two in all. So words are
points in a K-d tree of letter counts, one tree for each word length, and a word
looks for near ones among its own length and the two next to it. Only boxes
within reach are opened; the order of letters is then compared exactly.

Words of a frequent length are spread over several tasks by the upper part of
such a tree, which is fitted on a sample of them. Each word is stored in one cell
and looks into every cell whose box it can reach, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.flat import ragged_index
from condmon.llm.kd_tree import KdTree
from condmon.llm.shipping import ship_package
from condmon.llm.stored import stored

#: Maximal runs of these are words.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words stored in one cell, about; a longer list of one length is cut.
CELL_WORDS = 20_000
#: Words of one length on which the cut into cells is fitted, about.
SAMPLE_WORDS = 20_000
LEAF_WORDS = 16
#: Letters fall into this many counts by code point; a-z have their own.
COUNTS = 32
#: Characters compared at once.
CHARS_TOGETHER = 1 << 22

#: For a word that is longer by so many letters than those of a tree: how many
#: letters an edit adds to it and takes away.
REACH = {-1: (1, 0), 0: (1, 1), 1: (0, 1)}


def letter_runs(text: Column, least_length: int = 7) -> Column:
    """All maximal runs of letters with at least ``least_length``, A-Z lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(runs, lambda run: F.translate(run, upper, upper.lower()))


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)
    return codes.astype(np.uint8) if codes.size and codes.max() < 256 else codes


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often letters of each kind occur in each word."""
    n = len(letters)
    place = (np.arange(n)[:, None] * COUNTS + letters % COUNTS).ravel()
    return np.bincount(place, minlength=n * COUNTS).reshape(n, COUNTS).astype(np.int32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` turns into that row of ``b`` by exactly one edit.

    All words of a side have one length; the lengths differ by one at most.
    """
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    length = short.shape[1]
    same_start = np.cumprod(short == long[:, :-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    same_end = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    return same_start + same_end >= length


def near_pairs(stored_letters: np.ndarray, letters: np.ndarray, tree: KdTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(row of letters, row of stored_letters)`` that are one edit apart."""
    more, fewer = REACH[letters.shape[1] - stored_letters.shape[1]]
    together = max(1, CHARS_TOGETHER // letters.shape[1])
    for i in range(0, len(letters), 4096):
        part = letters[i : i + 4096]
        row, leaf = tree.search(_counts(part), more, fewer)
        sizes = np.diff(tree.edges)[leaf]
        ends = np.cumsum(sizes)
        j = 0
        while j < len(row):
            # Leaves are opened until enough characters are there to compare.
            k = max(j + 1, int(np.searchsorted(ends, (ends[j - 1] if j else 0) + together, side="right")))
            mine = np.repeat(row[j:k], sizes[j:k])
            theirs = tree.order[ragged_index(tree.edges[leaf[j:k]], sizes[j:k])]
            near = one_edit(part[mine], stored_letters[theirs])
            yield i + mine[near], theirs[near]
            j = k


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """For the words that look into a cell: how many of its words are near, and
    the most frequent of those (the least word of equally frequent ones)."""
    length = cell["length"][0].as_py()
    homes = cell.filter(cell["home"]).sort_by("word")
    result: dict[str, list] = {"word": [], "n_near": [], "best_n": [], "best": []}
    if len(homes):
        words, n = homes["word"].to_pylist(), homes["n"].to_numpy()
        letters = _letters(words, length)
        tree = KdTree(_counts(letters), max(0, int(np.ceil(np.log2(len(words) / LEAF_WORDS)))))
        all_words, sizes = cell["word"].to_pylist(), cell["size"].to_numpy()
        for size in np.unique(sizes):
            guests = [all_words[i] for i in np.flatnonzero(sizes == size)]
            found = list(near_pairs(letters, _letters(guests, int(size)), tree))
            a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
            order = np.lexsort((b, -n[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            result["word"] += [guests[i] for i in a[first]]
            result["n_near"] += np.diff(first, append=len(a)).tolist()
            result["best_n"] += n[b[first]].tolist()
            result["best"] += [words[i] for i in b[first]]
    types = {"word": pa.string(), "n_near": pa.int64(), "best_n": pa.int64(), "best": pa.string()}
    return pa.table({k: pa.array(v, types[k]) for k, v in result.items()})


def _fit_cells(words: DataFrame) -> dict[int, KdTree]:
    """The upper trees of all lengths with more than ``CELL_WORDS`` words."""
    lengths = words.groupBy("size").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") > CELL_WORDS)
    share = F.ceil(F.col("all") / SAMPLE_WORDS)
    sample = (
        words.join(F.broadcast(lengths), "size")
        .where(F.pmod(F.xxhash64("word"), share) == 0)
        .groupBy("size", "all")
        .agg(F.collect_list("word").alias("words"))
    )
    return {
        r["size"]: KdTree(_counts(_letters(sorted(r.words), r["size"])), int(np.ceil(np.log2(r["all"] / CELL_WORDS))))
        for r in sample.collect()
    }


def _cells(word: Column, trees: dict[int, KdTree]) -> Column:
    """The cells a word looks into, and whether it is stored there."""

    @F.arrow_udf("array<struct<length: int, cell: int, home: boolean>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            words = batch.to_pylist()
            sizes = np.array([len(w) for w in words], np.int64)
            rows, lengths, cells, homes = ([np.zeros(0, np.int64)] for _ in range(4))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                counts = _counts(_letters([words[i] for i in own], int(size)))
                for longer, (more, fewer) in REACH.items():
                    length = int(size) - longer
                    tree = trees.get(length) or KdTree(np.zeros((0, COUNTS), np.int32), 0)
                    row, leaf = tree.search(counts, more, fewer)
                    rows.append(own[row])
                    lengths.append(np.full(len(row), length))
                    cells.append(leaf)
                    homes.append((leaf == tree.home(counts)[row]) & (longer == 0))
            row, length, cell, home = (np.concatenate(x) for x in (rows, lengths, cells, homes))
            order = np.argsort(row, kind="stable")
            places = pa.StructArray.from_arrays(
                [pa.array(length[order], pa.int32()), pa.array(cell[order], pa.int32()), pa.array(home[order].astype(bool))],
                ["length", "cell", "home"],
            )
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(len(words) + 1)), pa.int32()), places)

    return run(word)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best_n, best)`` for each word of ``words`` with a near one.

    ``words`` has different words and their frequencies ``n``. ``best`` is the
    near word with the largest ``n``, the least in code-point order of several.
    """
    ship_package(words.sparkSession)
    sized = words.select("word", F.col("n").cast("long").alias("n"), F.char_length("word").alias("size"))
    placed = sized.withColumn("place", F.explode(_cells(F.col("word"), _fit_cells(sized))))
    found = (
        placed.select("word", "n", "size", "place.*")
        .groupBy("length", "cell")
        .applyInArrow(_near_in_cell, "word string, n_near long, best_n long, best string")
    )
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.n")).alias("best_n"), F.col("b.word").alias("best")
    )


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of each word of ``words``, which has columns ``word`` and ``n``.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``times`` as often; otherwise NULL. ``root`` follows the forms to the last one
    and is the word itself without a form. ``n_near`` counts near words; ``form_n``
    is the frequency of the form. Rows without a word are left out, and repeated
    words count together. An empty table gives an empty one.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = stored(words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "word-counts")
    near = counts.join(near_words(counts), "word", "left")
    has_form = F.col("best_n") >= times * F.col("n")
    forms = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("best")).alias("form"),
            F.when(has_form, F.col("best_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the steps; frequencies grow with each, so they end soon.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots"
        )
        if roots.where("next IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next")
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

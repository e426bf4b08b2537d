"""Line-first cleaning: rules judge each line of a text; failing lines go, and a
document that loses too much of its text is rejected.

Only built-in functions are used, and nothing is shuffled: each document is
judged in its own row. Words are maximal runs of characters other than space
and the controls 9 to 13. NULL counts as an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that is looked for elsewhere in the text.
WINDOW = 5
#: A document needs this many words, and at most this percentage in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED = 20
#: A document is rejected when its failing lines hold a larger share of its text.
MOST_LOST = 0.5

#: A line of prose ends a sentence, also inside closing quotes or brackets.
CLOSING = "\"'’”»)]"
SENTENCE_ENDS = ".!?…。！？:;"
#: Menus and breadcrumbs part their items by these, three or more in a line.
SEPARATORS = "|»›•·>"
#: Texts that sites and licences put on every page, in lines of at most so many characters.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|licen[sc]ed under|released under the|terms of (?:use|service)|privacy policy"
    r"|cookie policy|accept (?:all )?cookies|enable javascript|subscribe to our|sign up for our|click here"
    r"|skip to (?:main )?content)\b"
)
BOILERPLATE_CHARS = 200


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in the text.

    Windows are compared by 64-bit hashes.
    """

    def coverage(starts: Column) -> Column:
        # Windows at neighbouring places share words; each word counts once.
        steps = F.transform(
            starts, lambda at, i: F.coalesce(F.least(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = lambda all_: F.filter(all_, lambda x, i: same(x, F.get(all_, i - 1)) | same(x, F.get(all_, i + 1)))
        return F.sort_array(F.transform(_bound(placed, twice), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _bound(starts(hashes), coverage)
        )

    def windows(w: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return _bound(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(_bound(windows(w), count)))


def line_passes(line: Column, symbols: Column) -> Column:
    """Whether a line is prose: it ends a sentence, has small letters if it has
    capitals, is no menu and no boilerplate, and at most a tenth of its characters
    are symbols. Lines without words pass. ``symbols`` tells whether the text has
    any symbols or separators."""
    end = F.right(F.btrim(line, F.lit(SPACES + CLOSING)), F.lit(1))
    count = lambda characters: F.char_length(line) - F.char_length(_without(line, characters))
    return (F.btrim(line, F.lit(SPACES)) == "") | (
        F.lit(SENTENCE_ENDS).contains(end)
        & (end != "")
        & (line.rlike(r"\p{Ll}") | ~line.rlike(r"\p{Lu}"))
        & (~symbols | ((count(SYMBOLS) * 10 <= F.char_length(line)) & (count(SEPARATORS) < 3)))
        & ((F.char_length(line) > BOILERPLATE_CHARS) | ~line.rlike(BOILERPLATE))
    )


def clean_documents(docs: DataFrame, text_col: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """Add ``cleaned`` to ``docs``, a struct with the measures of each text, the
    text without failing lines, and the verdict:

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of five that occur twice or more),
    ``base_failed`` (too few words or too many repeated ones), ``text``,
    ``lost`` (share of ``word_chars`` in failing lines) and ``kept``.

    A text without words fails and has lost nothing. An existing column
    ``cleaned`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def word_measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")
        )

    def character_measures(dense: Column) -> Column:
        chars = F.char_length(dense).cast("long")
        return F.struct(
            chars.alias("word_chars"),
            (chars - F.char_length(_without(dense, SYMBOLS))).alias("n_symbols"),
            dense.rlike(f"[{re.escape(SYMBOLS + SEPARATORS)}]").alias("marked"),
        )

    def line_measures(chars: Column) -> Callable[[Column], Column]:
        def measure(lines: Column) -> Column:
            worded = F.filter(lines, lambda line: F.btrim(line, F.lit(SPACES)) != "")
            good = F.filter(lines, lambda line: line_passes(line, chars["marked"]))
            return _bound(
                good,
                lambda kept: F.struct(
                    _bound(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
                    F.when(F.size(kept) == F.size(lines), 0)
                    .otherwise(chars["word_chars"] - F.char_length(_without(F.array_join(kept, ""), SPACES)))
                    .alias("lost_chars"),
                    F.array_join(kept, "\n").alias("text"),
                ),
            )

        return measure

    def judge(m: Column) -> Column:
        n, repeated, chars = m["words"]["n_words"], m["words"]["n_repeat_words"], m["chars"]["word_chars"]
        failed = (n < LEAST_WORDS) | (repeated * 100 > n * MOST_REPEATED)
        lost = F.when(chars == 0, 0.0).otherwise(m["lines"]["lost_chars"] / chars)
        return F.struct(
            m["words"]["n_words"].alias("n_words"),
            chars.alias("word_chars"),
            m["chars"]["n_symbols"].alias("n_symbols"),
            m["lines"]["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            m["lines"]["text"].alias("text"),
            lost.alias("lost"),
            (~failed & (lost <= most_lost)).alias("kept"),
        )

    words = F.array_remove(F.split(text, r"\s+"), "")
    measured = _bound(
        _bound(_without(text, SPACES), character_measures),
        lambda chars: F.struct(
            chars.alias("chars"),
            _bound(words, word_measures).alias("words"),
            _bound(F.split(text, "\n"), line_measures(chars)).alias("lines"),
        ),
    )
    return docs.withColumn("cleaned", _bound(measured, judge))

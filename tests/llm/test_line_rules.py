"""Line-first cleaning against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from helpers import ODD_TEXTS, WORD, documents

from condmon.llm import line_rules

PROSE = "The crew checked the pump twice and found that the bearing was still cold."
OTHER = "Later that week a second reading confirmed what everyone had already expected."


def measures(text: str | None) -> tuple:
    text = text or ""
    found = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    dense = "".join(found)
    return (
        len(found),
        len(dense),
        len(re.findall(r"[#*$%&|<>]", dense)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(found) < 10 or 100 * len(repeated) > 20 * len(found),
    )


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [
        "".join(rng.choice(["a ", "b ", "c#", "d\n", " e", "\t", "f. "]) for _ in range(rng.randrange(120))) for _ in range(150)
    ]
    found = line_rules.clean_documents(documents(spark, texts)).select("doc_id", "text", "kept", "cleaned.*")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in found.select("doc_id", *columns).collect():
        assert tuple(row[c] for c in columns) == measures(texts[row.doc_id]), texts[row.doc_id]


def test_failing_lines_go_and_decide(spark):
    cases = {
        "clean": (f"{PROSE}\n\n{OTHER}", f"{PROSE}\n\n{OTHER}", True),
        "license line": (f"{PROSE}\n{OTHER}\nAll rights reserved.", f"{PROSE}\n{OTHER}", True),
        "menu": (f"{PROSE}\nHome | News | Shop | Help.\n{OTHER}", f"{PROSE}\n{OTHER}", True),
        "quoted end": (f'"{PROSE}"\n{OTHER} ', f'"{PROSE}"\n{OTHER} ', True),
        "cut lines": ("the pump and the crew and a bearing\nbut no line here ever ends a sentence\nGood.", "Good.", False),
        "shouted": (PROSE.upper(), "", False),
        "symbols": (PROSE.replace(" ", "### "), "", False),
        "no capitals": ("この ポンプ は とても 冷たい ので 今日 は 止めて 明日 また 調べます。", None, True),
        "too short": ("It is short.", "It is short.", False),
    }
    texts = [text for text, _, _ in cases.values()]
    rows = line_rules.clean_documents(documents(spark, texts)).select("doc_id", "cleaned").collect()
    for row in rows:
        name = list(cases)[row.doc_id]
        text, left, kept = cases[name]
        assert (row.cleaned.text, row.cleaned.kept) == (text if left is None else left, kept), name


def test_empty_table_and_clashing_column(spark):
    found = line_rules.clean_documents(documents(spark, []).withColumnRenamed("source", "cleaned"))
    assert found.count() == 0 and found.columns.count("cleaned") == 1


def test_plan_has_no_python_and_no_shuffle(spark):
    found = line_rules.clean_documents(documents(spark, ["x"]).select("doc_id", "text"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan

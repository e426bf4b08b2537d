"""Reply trees formatted as conversations, one for each chosen branch.

A message answers its parent. Every path from a root to a leaf is a branch. The
ancestors of all leaves are found by self-joins that double the distance each
time, so a tree of depth ``d`` takes ``log2(d)`` joins. The branches of a tree
are ranked by the mean score of their messages.

A turn is written as ``<|role|>ROLE<|text|>TEXT</s>``. Where a text or role
holds such a mark, or one of the widespread ``<s>``, ``[INST]`` and
``[/INST]``, a backslash after its first character takes its meaning away;
reading removes one backslash again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.llm.stored import stored

ROLE, TEXT, END = "<|role|>", "<|text|>", "</s>"
_MARK_REST = r"(\|role\|>|\|text\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Take their meaning from marks inside ``text``; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _MARK_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK_REST, "$1$2$3")


def branches(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, node, back)`` for each message on the way from a leaf to its root."""
    links = stored(messages.select("tree", "node", F.col("parent").alias("up")), "reply-links")
    links = links.join(links.select("tree", F.col("node").alias("up")), ["tree", "up"], "left_semi")
    links = stored(links.where("up < node").select("tree", "node", "up"), "reply-links")
    answered = links.select("tree", F.col("up").alias("node")).distinct()
    leaves = messages.select("tree", "node").join(answered, ["tree", "node"], "left_anti")
    paths = stored(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back")), "paths")
    distance = 1
    while not links.isEmpty():
        farther = paths.join(links, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("back") + distance).alias("back")
        )
        paths = stored(paths.unionByName(farther), "paths")
        next_links = links.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        links = stored(links.join(next_links, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "reply-links")
        distance *= 2
    return paths


def format_trees(
    messages: DataFrame,
    best: int | None = None,
    learned_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the ``best`` branches of each tree (by default all).

    ``messages`` has ``tree``, ``node``, ``parent`` (integers), ``role``,
    ``text`` and ``score``; other columns are ignored. Returns ``tree``,
    ``leaf``, ``rank`` (1: highest mean score, then smallest leaf), ``turns``,
    ``formatted`` and ``loss``: start (from 0) and length of the texts to learn
    from, in characters of ``formatted``.

    A NULL text or role counts as empty, a NULL score as 0. A message whose
    parent is missing or not older (a larger or equal number) starts a tree of
    its own. Of rows with the same tree and node the greatest counts; rows
    without either belong to no tree and are left out.
    """
    row = F.struct("parent", "role", "text", "score")
    known = messages.where("tree IS NOT NULL AND node IS NOT NULL")
    nodes = stored(known.groupBy("tree", "node").agg(F.max(row).alias("m")).select("tree", "node", "m.*"), "messages")
    paths = branches(nodes)
    scores = nodes.select("tree", "node", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    ranked = paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).drop("score")
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)

    role, text = escape(F.col("role")), escape(F.col("text"))
    head = F.concat(F.lit(ROLE), role, F.lit(TEXT))
    turns = nodes.select(
        "tree",
        "node",
        F.concat(head, text, F.lit(END)).alias("turn"),
        F.char_length(head).alias("skip"),
        F.char_length(text).alias("length"),
        F.coalesce(F.col("role").isin(*learned_roles), F.lit(False)).alias("learned"),
    )
    earlier = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        paths.join(ranked, ["tree", "leaf"])
        .join(turns, ["tree", "node"])
        .withColumn("start", F.coalesce(F.sum(F.char_length("turn")).over(earlier), F.lit(0)) + F.col("skip"))
    )
    listed = placed.groupBy("tree", "leaf", "rank").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("place"), "turn", "start", "length", "learned"))).alias("all")
    )
    spans = F.transform(
        F.filter("all", lambda t: t["learned"]),
        lambda t: F.struct(t["start"].alias("start"), t["length"].cast("long").alias("length")),
    )
    return listed.select(
        "tree",
        "leaf",
        "rank",
        F.size("all").cast("long").alias("turns"),
        F.array_join(F.transform("all", lambda t: t["turn"]), "").alias("formatted"),
        spans.alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    parts = F.split(formatted, END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substr(turn, F.lit(len(ROLE) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substr(turn, F.locate(TEXT, turn) + len(TEXT))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, read back and joined without anything between."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )

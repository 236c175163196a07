"""Conversations from reply trees.

A reply tree holds messages with a parent each.  ``best_branches`` enumerates root-to-leaf paths
by joining the ancestor table with itself: each round doubles the distance of the known
ancestor, so a thread of n messages takes about log2(n) rounds.  Branches are ranked by the mean
score of their messages and the best ones are expanded from the same tables.
``format_branches`` writes each chosen branch as one text with marked turns and a loss mask.

Turns are ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings inside a text, also those of
other chat formats, get a backslash after their first character (one more if there are some), so
no text can open or close a turn; ``unescape`` takes it off again.  All steps are column
expressions and joins.

Null texts and roles are empty, null scores are 0.  A message whose parent is missing starts a
tree of its own; messages on a cycle have no root and belong to no branch.  Message ids must be
unique within a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.quality import let
from shopflow.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string.
_CONTROL_REST = r"(?=\||/?s>|/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL_REST, "$1")


def _escape_role(role: Column) -> Column:
    """Roles stand on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def threads_as_trees(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text): each replies to the one
    before.  Turns with equal numbers follow one another by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).cast("long").alias("node_id"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "tree_id",
        "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def best_branches(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the ``branches`` best root-to-leaf paths of every tree.

    Returns tree_id, branch (rank from 1; ties go to the lower leaf id), node_id and depth (0 at
    the root)."""
    links = nodes.select(
        "tree_id", "node_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    )
    known = links.select(F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"))
    links = links.join(
        known, F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col("parent_id") == F.col("_n")), "left"
    )
    # anc is the ancestor 2^k levels up; total and steps cover the messages below it.
    reach = stored(
        links.select("tree_id", "node_id", F.col("_n").alias("anc"), F.col("score").alias("total"), F.lit(1).alias("steps")),
        "branch-links",
    )
    levels = []
    rounds = reach.count().bit_length() + 1
    while len(levels) < rounds and reach.where(F.col("anc").isNotNull()).limit(1).count():
        levels.append(reach.select("tree_id", "node_id", "anc").where(F.col("anc").isNotNull()))
        above = reach.select(
            F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"), F.col("anc").alias("_a"),
            F.col("total").alias("_total"), F.col("steps").alias("_steps"),
        )
        reach = stored(
            reach.join(above, F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col("anc") == F.col("_n")), "left").select(
                "tree_id",
                "node_id",
                F.col("_a").alias("anc"),
                (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
                (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            ),
            "branch-links",
        )
    rooted = reach.where(F.col("anc").isNull())
    leaves = rooted
    if levels:
        parents = levels[0].select(F.col("tree_id").alias("_t"), F.col("anc").alias("_n")).distinct()
        leaves = rooted.join(
            parents, F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col("node_id") == F.col("_n")), "left_anti"
        )
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node_id")
    members = (
        leaves.withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
        .select("tree_id", "branch", "node_id", (F.col("steps") - 1).alias("depth"))
    )
    for k in reversed(range(len(levels))):
        up = levels[k].select(F.col("tree_id").alias("_t"), F.col("node_id").alias("_n"), "anc")
        members = members.unionByName(
            members.join(up, F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col("node_id") == F.col("_n"))).select(
                "tree_id", "branch", F.col("anc").alias("node_id"), (F.col("depth") - F.lit(1 << k)).alias("depth")
            )
        )
        members = stored(members, "branch-members")
    return members


def format_branches(nodes: DataFrame, branches: int = 1, loss_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: tree_id, branch, n_turns, text and ``loss_spans`` (start and
    length in code points of every text by ``loss_role``, which alone bear loss)."""
    texts = nodes.select(
        F.col("tree_id").alias("_t"),
        F.col("node_id").alias("_n"),
        F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        (F.coalesce("role", F.lit("")) == loss_role).alias("loss"),
    )
    turns = best_branches(nodes, branches).join(
        texts, F.col("tree_id").eqNullSafe(F.col("_t")) & (F.col("node_id") == F.col("_n"))
    )
    size = F.char_length("head") + F.char_length("body") + F.lit(len(END) + 1)
    before = Window.partitionBy("tree_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.select(
        "tree_id",
        "branch",
        F.struct(
            "depth",
            F.concat("head", "body", F.lit(END + "\n")).alias("piece"),
            F.when(
                F.col("loss"),
                F.struct(
                    (F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("head")).cast("int").alias("start"),
                    F.char_length("body").alias("length"),
                ),
            ).alias("span"),
        ).alias("turn"),
    )
    joined = placed.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return joined.select(
        "tree_id",
        "branch",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("text"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: let(
            F.instr(p, "\n"),
            lambda at: F.struct(
                _unescape_role(F.substring(p, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"),
                unescape(F.substring(p, at + 1, F.char_length(p))).alias("text"),
            ),
        ),
    )


def loss_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return let(
        text,
        lambda t: F.array_join(
            F.transform(loss_spans, lambda s: unescape(F.substring(t, s["start"] + 1, s["length"]))), ""
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back: turn count, digests of the turns and of the
    text that bears loss, and the formatted length."""
    formatted = format_branches(threads_as_trees(turns))
    read = formatted.select(
        F.col("tree_id").alias("conv_id"),
        parse_turns(F.col("text")).alias("turns"),
        loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
    plain = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Mix sources, languages and topics to target weights.

Iterative proportional fitting rakes the corpus's token counts: the cells of a
(source, language, topic) table are scaled to each list of target shares in
turn, until all lists hold at once. Documents are then sampled with their
cell's ratio of wanted to present tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.workspace import Workspace

KEYS = ("source", "lang", "topic")
KEEP = 0.9  # of all tokens in a sample


def token_count(text: Column) -> Column:
    """Words at ASCII white space, as a stand-in for tokens; 0 for null or blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_form(text: Column) -> Column:
    """A coarse topic by how a text is written: ``notice``, ``table``, ``note`` or ``prose``."""
    notice = text.rlike(r"(?i)licen[sc]e|copyright|all rights reserved")
    return F.when(notice, "notice").when(text.contains(" | "), "table").when(F.length(text) < 500, "note").otherwise("prose")


def tempered_shares(cells: DataFrame, key: str, power: float) -> DataFrame:
    """Target shares of ``key`` in proportion to its tokens to a power: below 1, large groups give way to small ones."""
    return cells.groupBy(key).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))


def _factor(df: DataFrame, weight: str, most: str, goal: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``factor``, by which the weights of a group add up to its goal when each counts up to its ``most`` only.

    Rows are capped in the order of ``most`` / weight. The factor is the largest
    that any number of capped rows gives; a goal above all the group has caps every row.
    """
    groups = Window.partitionBy(*keys)
    falling = groups.orderBy(F.desc_nulls_last(F.try_divide(most, weight)))
    free = F.sum(most).over(falling)  # of the rows that are capped last, this one included
    capped = F.sum(most).over(groups) - free
    goal = F.least(goal, F.sum(most).over(groups))
    df = df.withColumn("factor", F.try_divide(goal - capped, F.sum(weight).over(falling)))
    return df.withColumn("factor", F.coalesce(F.max("factor").over(groups), F.lit(0.0)))


def rake(cells: DataFrame, targets: dict[str, DataFrame], space: Workspace, sweeps: int = 10, size: float | None = None) -> DataFrame:
    """Scale the cells' token counts until their sums match all target shares.

    ``cells`` has the key columns and ``tokens``; it has a row per combination of
    values, not per document. ``targets`` maps a key column to a table of that
    column and ``share`` (on any scale). A value without a target gets no tokens.
    Adds ``wanted``; the last list of targets holds exactly, the others as nearly
    as the sweeps reach.

    With ``size``, the wanted tokens add up to that many and no cell is asked for
    more than it has: what a short value lacks is shared out among the others, in
    proportion to their targets. Without it they add up to the present tokens, and
    a cell can be asked for more than it has.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    out = cells.withColumn("wanted", F.col("tokens").cast("double"))
    for key, shares in targets.items():
        if size is None:
            scale = F.lit(total / float(shares.agg(F.sum("share")).first()[0] or 1))
            goals = shares.select(key, (F.col("share") * scale).alias("goal"))
        else:
            present = cells.groupBy(F.col(key).alias("value")).agg(F.sum("tokens").cast("double").alias("most"))
            goals = _factor(shares.join(present, F.col(key).eqNullSafe(F.col("value"))), "share", "most", F.lit(float(size)))
            goals = goals.select(key, F.least("most", F.col("share") * F.col("factor")).alias("goal"))
        goals = goals.select(F.col(key).alias("value"), F.col("goal").alias(f"{key}_goal"))
        out = out.join(goals, F.col(key).eqNullSafe(F.col("value")), "left").drop("value")
    usable = reduce(Column.__and__, (F.coalesce(f"{key}_goal", F.lit(0.0)) > 0 for key in targets))
    out = out.withColumn("most", F.when(usable, F.col("tokens").cast("double")).otherwise(0.0))
    out = space.save(out, "sweep-0")
    for sweep in range(1, sweeps + 1):
        for key in targets:
            goal = F.coalesce(f"{key}_goal", F.lit(0.0))
            if size is None:
                now = F.sum("wanted").over(Window.partitionBy(key))
                out = out.withColumn("wanted", F.coalesce(F.when(now > 0, F.col("wanted") * goal / now), F.lit(0.0)))
            else:  # weights may pass what a cell has, so that a later sweep can lower them again
                out = _factor(out, "wanted", "most", goal, (key,)).withColumn("wanted", F.col("wanted") * F.col("factor")).drop("factor")
        out = space.save(out, f"sweep-{sweep}")
        space.drop(f"sweep-{sweep - 1}")
    wanted = F.col("wanted") if size is None else F.least("wanted", "most")
    return out.select(*cells.columns, wanted.alias("wanted"))


def sample_mixture(docs: DataFrame, powers: dict[str, float] | None = None, seed: int = 0, keep: float = KEEP) -> DataFrame:
    """Sample documents so that the tokens of each source, language and topic near their target shares.

    ``docs`` needs ``text``, ``source`` and ``lang``; the topic is how the text
    is written (:func:`text_form`). A target share is a value's tokens to the power
    given for its key (0.9 unless stated), so 1 keeps the mix and 0 levels it.
    Null is a value like any other.

    Returns the sampled documents in a struct ``doc`` with all their columns, and
    ``source``, ``lang``, ``topic``, ``tokens`` and ``probability``. The sample has about
    the share ``keep`` of all tokens. A value that has fewer tokens than its target
    asks for is kept whole, and the others fill up the sample. The choice follows
    a hash of doc_id and source: it is the same in every run, also for repeated rows.
    Documents without a word stay out, as they add no tokens.
    """
    powers = dict.fromkeys(KEYS, 0.9) | (powers or {})
    space = Workspace(docs.sparkSession, "mixing")
    text = F.col("doc.text").cast("string")
    marked = docs.select(F.struct("*").alias("doc")).select(
        "doc", "doc.source", "doc.lang", text_form(text).alias("topic"), token_count(text).alias("tokens")
    )
    cells = space.save(marked.groupBy(*KEYS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells")
    size = keep * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = rake(cells, {key: tempered_shares(cells, key, powers[key]) for key in KEYS}, space, size=size)
    rates = wanted.select(*(F.col(key).alias(f"{key}_of") for key in KEYS), (F.col("wanted") / F.col("tokens")).alias("probability"))
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"{key}_of")) for key in KEYS))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.source"), F.lit(1 << 52)) / float(1 << 52)
    chosen = marked.where("tokens > 0").join(rates, same).where(draw < F.col("probability"))
    return chosen.select("doc", *KEYS, "tokens", "probability")

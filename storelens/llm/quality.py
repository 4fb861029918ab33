"""Quality rules for documents, compiled from a threshold table into one projection.

Every measure is a built-in Spark expression over the whole text, so judging a
corpus is a single scan without a shuffle and without user functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.settled import settled

WINDOW = 5  # words in a window that counts as repeated

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine er im ist mit nicht sie und von zu "
    "ce dans des du elle en est et il la le les par pas pour que qui sur un une "
    "al con de del el las los no o para por se su una y"
).split()


PUNCTUATION = string.punctuation + "¡¿«»‹›“”„‚‘’…–—"  # may surround a stop word


class Rule(NamedTuple):
    """Keep a document only if ``measure`` lies within the bounds; None leaves a side open.

    Texts of fewer than ``words`` words are too short for the measure and pass.
    """

    measure: str
    least: float | None
    most: float | None
    words: int = 0


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "mean_word_length",
            "symbol_ratio", "stop_word_ratio", "duplicate_line_ratio")

# Measures are columns of `measured`. Ratios are taken over words or lines.
RULES = (
    Rule("mean_word_length", 2, 25),
    Rule("symbol_ratio", None, 0.25),
    Rule("stop_word_ratio", 0.02, None, words=30),  # a few sentences can lack stop words by chance
    Rule("duplicate_line_ratio", None, 0.5),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules use.

    Words are runs of characters other than white space; windows are runs of
    five words, and ``n_repeat_words`` counts the words in windows that occur
    at least twice in the text. A null text has no words, and its ratios are 0.
    Existing columns of the same names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.size
    out = docs.withColumn("_pieces", F.split(whole, r"[ \t-\r]", -1))
    out = out.withColumn("_words", F.array_remove("_pieces", ""))
    out = out.withColumns({
        "n_words": size("_words").cast("long"),
        "word_chars": (F.length(whole) - size("_pieces") + 1).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long"),
        "_lines": F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]")),
        "_windows": F.when(size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), size("_words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))),
        "_stops": size(F.filter("_words", lambda word: F.btrim(F.lower(word), F.lit(PUNCTUATION)).isin(STOP_WORDS))),
    })
    # Only texts that repeat a window pay for sorting their windows with positions.
    out = out.withColumn("_sorted", F.when(
        size(F.array_distinct("_windows")) < size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("_at", F.expr("""
        sort_array(transform(
            filter(_sorted, (w, k) -> get(_sorted, k + 1).h <=> w.h or get(_sorted, k - 1).h <=> w.h),
            w -> w.i))"""))
    covered = F.aggregate(
        "_at", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")),
        lambda s: s["n"])
    out = out.withColumns({
        "n_lines": size("_lines").cast("long"),
        "n_dup_lines": (size("_lines") - size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    })
    per = lambda count, total: F.when(F.col(total) > 0, count / F.col(total)).otherwise(0.0)
    out = out.withColumns({
        "mean_word_length": per(F.col("word_chars"), "n_words"),
        "symbol_ratio": per(F.col("n_symbols"), "n_words"),
        "stop_word_ratio": per(F.col("_stops"), "n_words"),
        "duplicate_line_ratio": per(F.col("n_dup_lines"), "n_lines"),
    }).drop("_pieces", "_words", "_lines", "_windows", "_stops", "_sorted", "_at")
    return settled(out, MEASURES)


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean expression that is true when every rule of the table holds."""
    holds = F.lit(True)
    for rule in rules:
        short = F.col("n_words") < rule.words
        if rule.least is not None:
            holds = holds & (short | (F.col(rule.measure) >= rule.least))
        if rule.most is not None:
            holds = holds & (short | (F.col(rule.measure) <= rule.most))
    return holds


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", min_words: int = 10,
          max_repeat_percent: int = 20) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each document.

    ``base_failed``: the text has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them lie in repeated windows. ``kept``:
    neither that nor any rule of the table rejects the document.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured(docs, text).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & compile_rules(rules))

"""Spelling variants: words that differ from a far more frequent one by a single character.

Near words are found by pivotal grams. Of the two-character pieces (grams) of a
word, its prefix holds the rarest three, and its pivots are the two disjoint
ones among them that are rarest together. One edit leaves one of two disjoint
grams whole. So of two near words, the one whose prefix ends at the rarer gram
has a pivot that lies in the other's prefix, and joining all pivots with all
prefixes finds every near pair.

A border between the two pivots and a cut in each half divide a word into four
stretches. The edit lies in one of them, and the rest of the word is whole,
with the pivot of the other half at its place from the start or the end. Place
and rest together make a join key, so that few words other than near ones meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import ensure_checkpoint_dir

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3  # grams of a prefix: one edit touches two overlapping grams at most


def words_of(text: Column) -> Column:
    """All words of a text in order, with A-Z lower-cased; null for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def pivots(ranks: Sequence[int]) -> tuple[int, int]:
    """Places of two grams that don't overlap and whose ranks have the least sum; later ones on ties.

    ``ranks`` gives each gram of a word by its place; there must be at least three.
    """
    best, least = (0, 2), math.inf
    first = 0  # the least rank that ends before the gram at hand
    for j in range(2, len(ranks)):
        if ranks[j - 2] <= ranks[first]:
            first = j - 2
        if ranks[first] + ranks[j] <= least:
            best, least = (first, j), ranks[first] + ranks[j]
    return best


def keys_behind(word: str, length: int, at: int, border: int) -> list[str]:
    """Keys for an edit behind the border, with the gram at ``at`` whole.

    Border and cut are places in a word of ``length``, the near word's if that has the pivot.
    """
    cut = (border + length) // 2
    return [f"{at}|{word[:border]}|{word[cut + len(word) - length:]}", f"{at}|{word[:cut]}|"]


def keys_before(word: str, length: int, back: int, border: int) -> list[str]:
    """Keys for an edit before the border, with the gram that starts ``back`` characters before the end whole."""
    cut, shift = border // 2, len(word) - length
    return [f"-{back}||{word[cut + shift:]}", f"-{back}|{word[:cut]}|{word[border + shift:]}"]


def pivot_keys(word: str, first: int, second: int) -> list[str]:
    """Join keys of a word's two pivots, for an edit in each of its four stretches."""
    size = len(word)
    border = max(first + 2, min(size // 2, second))
    return keys_behind(word, size, first, border) + keys_before(word, size, size - second, border)


def prefix_keys(word: str, at: int) -> set[str]:
    """All keys with which a pivot of a near word can match the gram at ``at``."""
    keys: set[str] = set()
    for length in (len(word) - 1, len(word), len(word) + 1):
        for border in range(at + 2, max(at + 2, length // 2) + 1):
            keys.update(keys_behind(word, length, at, border))
        there = at + length - len(word)  # the gram's place in the near word, if the edit comes before it
        for border in range(max(2, min(there, length // 2)), there + 1):
            keys.update(keys_before(word, length, len(word) - at, border))
    return keys


def index_entries(word: str, ranks: dict[str, int]) -> tuple[list[str], list[str]]:
    """Join keys of a word's pivots and of its whole prefix; ``ranks`` orders grams from the rarest on."""
    own = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(own)[PREFIX - 1]
    prefix = [i for i, rank in enumerate(own) if rank <= last]
    chosen = pivots([rank if rank <= last else math.inf for rank in own])
    return pivot_keys(word, *chosen), sorted(set().union(*(prefix_keys(word, i) for i in prefix)))


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``other``, both ways, for words that differ by one inserted, deleted or replaced character.

    ``words`` has a column ``word`` of distinct words of at least four characters.
    """
    spark = words.sparkSession
    # Words are made of a fixed alphabet, so there are at most as many grams as the square of its size.
    place = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1))
    grams = words.select("word", place.alias("at")).select(F.substring("word", F.col("at"), F.lit(2)).alias("gram"))
    counted = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = spark.sparkContext.broadcast({row["gram"]: i for i, row in enumerate(counted)})

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index_entries(word, ranks.value) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.list_(pa.string())),
                 pa.array([p for _, p in found], pa.list_(pa.string()))], ["word", "pivots", "prefix"])

    # Words are short but costly to index, so they are spread wider than their size calls for.
    spread = words.select("word").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
    index = spread.mapInArrow(entries, "word string, pivots array<string>, prefix array<string>").checkpoint()
    hashed = lambda keys: F.transform(keys, lambda key: F.xxhash64(key))  # shorter to sort; pairs are verified
    left = index.select("word", F.explode(hashed("pivots")).alias("key"))
    right = index.select(F.col("word").alias("other"), F.explode(hashed("prefix")).alias("key"))
    near = ((F.abs(F.char_length("word") - F.char_length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1))
    pairs = left.join(right, "key").where(near).select("word", "other")
    return pairs.union(pairs.select("other", "word")).distinct()


def group_variants(words: DataFrame, word: str = "word", length: int = 6, count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each distinct word.

    ``words`` has a row for each occurrence of a word, made of the characters
    of ``WORD``. Words of fewer than ``length`` characters (at least four) or
    ``count`` occurrences ``n`` are left out, and so are nulls.

    A word's ``form`` is the most frequent (then the first) of its ``n_near``
    near words, if that occurs at least ``ratio`` times as often, else null;
    ``form_n`` is how often. ``root`` is where following forms ends, the word
    itself if it has none. An empty table gives an empty result.
    """
    if length < PREFIX + 1 or ratio < 2:
        raise ValueError(f"words need {PREFIX + 1} characters or more, and forms twice a word's occurrences or more")
    ensure_checkpoint_dir(words.sparkSession)
    counted = words.select(F.col(word).alias("word")).where(F.char_length("word") >= length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= count).checkpoint()
    near = near_words(counted).join(counted.withColumnsRenamed({"word": "other", "n": "other_n"}), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    table = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint()

    # Each form is ``ratio`` times as frequent as the one before, which bounds the steps to a root; a pass doubles them.
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    most = table.agg(F.max("n")).first()[0] or 1
    steps = math.floor(math.log(max(most / count, 1), ratio)) + 1
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Benchmark decontamination by winnowed fingerprints.

A text's fingerprints are the smallest hashes of five-word runs in every ten
consecutive words. Two texts that share ten words therefore share a
fingerprint, whatever surrounds the passage. Documents keep only fingerprints
that may occur in the benchmark, extend each to the ten-word windows around it,
and an exact join with the benchmark's windows decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text_arrays import Words, find_words, gram_hashes, mix, separators, text_slices
from storelens.session import ensure_checkpoint_dir

WINDOW = 10  # words that an item and a document must share
RUN = 5      # words in a fingerprint
FILTER_BYTES = 1 << 22

# Words are runs of digits, letters and characters beyond ASCII.
IN_WORD = separators(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

WINDOW_ROWS = "item_id string, length int, window long, fingerprint long"


def window_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the ``length`` words that begin at each word; different lengths give different hashes."""
    return mix(gram_hashes(words.hashes, length) + np.uint64(length))


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the smallest five-word run in every ten words of each text."""
    runs = gram_hashes(words.hashes, RUN)
    span = WINDOW - RUN + 1
    windows = len(runs) - span + 1
    if windows <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    least, at = runs[:windows].copy(), np.arange(windows)
    for i in range(1, span):
        smaller = runs[i:i + windows] < least
        least[smaller] = runs[i:i + windows][smaller]
        at[smaller] = np.flatnonzero(smaller) + i
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    whole = np.arange(windows) + WINDOW <= ends[:windows]  # windows that lie within one text
    chosen = np.unique(at[whole])
    return chosen, runs[chosen]


def _spread(starts: np.ndarray, before: int) -> np.ndarray:
    """All numbers from ``before`` less than each start up to it, once each."""
    return np.unique((starts[:, None] - np.arange(before + 1)).ravel())


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item and the fingerprints in it, as rows of ``WINDOW_ROWS``.

    An item of fewer than ten words is one window, found by its own hash. An
    item without words, or with a null text, has none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0)
            for first, last, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, IN_WORD)
                counts = np.diff(words.bounds)
                chosen, marks = fingerprints(words)
                full = window_hashes(words, WINDOW)
                for i in range(first, last):
                    a, n = words.bounds[i - first], counts[i - first]
                    if not n:
                        continue
                    length = min(int(n), WINDOW)
                    if length < WINDOW:
                        own = Words(words.hashes[a:a + n], words.starts, words.ends, words.bounds)
                        found = prints = window_hashes(own, length)
                    else:
                        found = full[a:a + n - WINDOW + 1]
                        prints = marks[(chosen >= a) & (chosen < a + n)]
                    size = max(len(found), len(prints))
                    pad = lambda x: pa.array(np.concatenate([x, x[:1].repeat(size - len(x))]).view(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([items[i].as_py()] * size, pa.string()), pa.array([length] * size, pa.int32()),
                         pad(found), pad(prints)], ["item_id", "length", "window", "fingerprint"])

    return benchmark.select(F.col(item).cast("string"), text).mapInArrow(windows, WINDOW_ROWS)


def fingerprint_filter(windows: DataFrame) -> np.ndarray:
    """A table of bits, set for the benchmark's fingerprints; its size is fixed, whatever the benchmark's."""
    place = F.pmod("fingerprint", F.lit(FILTER_BYTES * 8))
    cells = (windows.select(F.shiftright(place, 3).alias("cell"), F.pmod(place, F.lit(8)).cast("int").alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits"))).toPandas()
    table = np.zeros(FILTER_BYTES, dtype=np.uint8)
    table[cells["cell"].to_numpy(dtype=np.int64)] = cells["bits"].to_numpy(dtype=np.uint8)
    return table


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document with what it shares with the benchmark.

    ``key``; ``n_words``; ``n_hit``, the words inside any occurrence of a
    benchmark window; ``hits``, their word ranges (start, length of each
    window); ``items``, the sorted ids (as strings) of items with a window
    there. Words are compared with A-Z lower-cased. A null text has no words.
    ``key`` identifies a document: repeated rows give one row. An item id may
    repeat; a null item id is left out of ``items``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    windows = benchmark_windows(benchmark, item, item_text).checkpoint()
    short = sorted(r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    shared = spark.sparkContext.broadcast(fingerprint_filter(windows))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value

        def known(hashes: np.ndarray) -> np.ndarray:
            place = hashes & np.uint64(FILTER_BYTES * 8 - 1)
            return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0

        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, IN_WORD)
                chosen, marks = fingerprints(words)
                starts, lengths, hashes = [], [], []
                for length in [*short, WINDOW]:
                    all_hashes = window_hashes(words, length)
                    if length == WINDOW:
                        at = _spread(chosen[known(marks)], WINDOW - RUN)
                    else:
                        at = np.flatnonzero(known(all_hashes))
                    at = at[(at >= 0) & (at < len(all_hashes))]
                    text_end = words.bounds[np.searchsorted(words.bounds, at, side="right")] if len(at) else at
                    at = at[at + length <= text_end]
                    starts.append(at)
                    lengths.append(np.full(len(at), length))
                    hashes.append(all_hashes[at])
                start = np.concatenate(starts)
                order = np.argsort(start, kind="stable")
                start = start[order]
                bounds = np.searchsorted(start, words.bounds)
                begins = words.bounds[np.searchsorted(words.bounds, start, side="right") - 1]
                found = pa.StructArray.from_arrays(
                    [pa.array((start - begins).astype(np.int32)),
                     pa.array(np.concatenate(lengths)[order].astype(np.int32)),
                     pa.array(np.concatenate(hashes)[order].view(np.int64))], ["start", "length", "window"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(words.bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), found)],
                    ["key", "n_words", "found"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text).mapInArrow(
        candidates, f"key {kind}, n_words long, found array<struct<start:int,length:int,window:long>>")
    items = windows.groupBy(F.col("window").alias("_window")).agg(F.sort_array(F.collect_set("item_id")).alias("_items"))
    # A document without candidates is joined by a hash of its key, so that these rows spread over all tasks.
    found = F.col("at").isNotNull()
    hits = (rows.select("key", "n_words", F.explode_outer("found").alias("at"))
            .withColumn("_at", F.when(found, F.col("at.window")).otherwise(F.xxhash64("key")))
            .join(items, (F.col("_at") == F.col("_window")) & found, "left")
            .groupBy("key").agg(
                F.max("n_words").alias("n_words"),
                F.sort_array(F.collect_set(F.when(F.col("_window").isNotNull(), F.struct("at.start", "at.length"))))
                .alias("hits"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items")))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, h: F.struct(
            F.greatest(s["end"], h["start"] + h["length"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - F.greatest(s["end"], h["start"]))).alias("n")),
        lambda s: s["n"])
    return hits.select(F.col("key").alias(key), "n_words", covered.cast("long").alias("n_hit"), "hits", "items")

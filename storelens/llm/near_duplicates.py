"""Near-duplicate documents: an exact Jaccard join of word-shingle sets, grouped by reachability.

Equal sets are joined first and stay one set from there on. An index then
lists the sets that may be similar: each set is entered under several keys,
each made of the smallest members under a few hash orders, so that two sets at
the threshold miss each other in all lists with a chance below one in a
billion. Sets that are connected through the lists form a family, and only
families are compared, by the sets' full contents:

* A small family is compared in one task. A large one is dealt into blocks by
  set size and hash, and each block first meets the few sets in the family's
  middle, those whose lists are longest. Most copies of a text are linked
  there, each set read a fixed number of times.
* Only lists that still hold unconnected sets are followed up, in further
  rounds over ever smaller families. The whole index is read once: lists of a
  single set are dropped there. What resists is compared block by block,
  but no two sets of the family's largest group again. Blocks whose sizes are
  too far apart can't hold a similar pair and are skipped unread.
* Within a block, the answers already computed for one set are used for
  those similar to it. Jaccard distance obeys the triangle inequality, so a
  set whose distance from the first set differs too much needs no comparison;
  and what is linked already isn't compared again, as only reachability counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.text_arrays import WHITE_SPACE, Words, find_words, gram_hashes, mix, separators, text_slices
from storelens.operators.joins import MAX_BROADCAST_KEYS
from storelens.session import ensure_checkpoint_dir

IN_WORD = separators(WHITE_SPACE)
KEY_ORDERS = 5          # hash orders combined into one index key
MISS = 1e-9             # chance that a pair at the threshold shares no key
BLOCK_SETS = 400        # expected sets in a block
BLOCK_SHINGLES = 4_000_000  # and shingles, of 8 bytes each
MIDDLES = 8             # sets of each size band that all blocks of a large family meet first


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's begin.

    A text of fewer than ``length`` words has its whole sequence as one
    shingle; a text without words has none.
    """
    grams = gram_hashes(words.hashes, length)
    sets = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= length:
            own = np.sort(grams[a:b - length + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            sets.append(mix(gram_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(grams[:0])
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate(sets), bounds


def index_keys(members: np.ndarray, bounds: np.ndarray, keys: int) -> np.ndarray:
    """``keys`` index keys for each non-empty set; similar sets are likely to have equal ones."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(1).integers(0, 1 << 32, size=(keys * KEY_ORDERS, 2), dtype=np.uint64)
    out = np.zeros((len(bounds) - 1, keys), dtype=np.uint64)
    for i, (flip, factor) in enumerate(seeds.astype(np.uint32)):
        least = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), bounds[:-1])
        out[:, i // KEY_ORDERS] = mix(out[:, i // KEY_ORDERS] + least + np.uint64(i + 1))
    return out


def linked_pairs(members: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Sets are similar if 100 * intersection >= percent * union. Set i is
    ``members[bounds[i]:bounds[i + 1]]``, without repeated members.
    """
    sizes = np.diff(bounds)
    _, coded = np.unique(members, return_inverse=True)
    marked = np.zeros(int(coded.max(initial=0)) + 1, dtype=bool)
    reach = 1 - percent / 100 + 1e-9
    pairs = []
    waiting = np.argsort(sizes, kind="stable")
    while len(waiting) > 1:
        pivot, waiting = waiting[0], waiting[1:]
        from_pivot = np.full(len(sizes), np.nan)  # distances from this component's first set
        from_pivot[pivot] = 0
        frontier = [pivot]
        while frontier and len(waiting):
            x = frontier.pop()
            near = ((100 * np.minimum(sizes[x], sizes[waiting]) >= percent * np.maximum(sizes[x], sizes[waiting]))
                    & ~(np.abs(from_pivot[waiting] - from_pivot[x]) > reach))
            tried = waiting[near]
            if not len(tried):
                continue
            marked[coded[bounds[x]:bounds[x + 1]]] = True
            starts = np.cumsum(sizes[tried]) - sizes[tried]
            at = np.arange(sizes[tried].sum()) + np.repeat(bounds[tried] - starts, sizes[tried])
            both = np.add.reduceat(marked[coded[at]], starts, dtype=np.int64)
            marked[coded[bounds[x]:bounds[x + 1]]] = False
            union = sizes[x] + sizes[tried] - both
            if x == pivot:
                from_pivot[tried] = 1 - both / union
            linked = tried[100 * both >= percent * union]
            if len(linked):
                pairs += [(int(x), int(y)) for y in linked]
                frontier += linked.tolist()
                waiting = waiting[~np.isin(waiting, linked)]
    return pairs


def _described(docs: DataFrame, key: str, text: str, length: int, keys: int) -> DataFrame:
    """``doc``, ``n`` shingles, ``content`` (equal for equal sets) and index ``keys`` of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                members, bounds = shingle_sets(find_words(data, offsets, IN_WORD), length)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                content = np.zeros(len(sizes), dtype=np.uint64)
                entries = np.zeros((0, keys), dtype=np.uint64)
                if len(full):
                    starts = np.append(bounds[full], bounds[-1])
                    content[full] = mix(np.add.reduceat(mix(members), bounds[full]) + sizes[full].astype(np.uint64))
                    entries = index_keys(members, starts, keys)
                ends = np.concatenate(([0], np.cumsum((sizes > 0) * keys)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(content.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(entries.ravel().view(np.int64)))],
                    ["doc", "n", "content", "keys"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        describe, "doc long, n long, content long, keys array<long>")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """``parts``, ``doc`` and ``members``, its packed shingle set."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(2)):
                members, bounds = shingle_sets(find_words(data, offsets, IN_WORD), length)
                sets = [members[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                parts, doc = (batch.column(i).slice(first, last - first) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([parts, doc, pa.array(sets, pa.binary())], ["parts", "doc", "members"])

    return docs.select("parts", "doc", "text").mapInArrow(packed, "parts array<long>, doc long, members binary")


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of the similar sets of each ``part`` to the smallest they reach there; a part's rows follow each other."""
    current, docs, sets = None, [], []

    def links() -> pa.RecordBatch:
        bounds = np.concatenate(([0], np.cumsum([len(s) // 8 for s in sets], dtype=np.int64)))
        pairs = linked_pairs(np.frombuffer(b"".join(sets), dtype=np.uint64), bounds, percent)
        first: dict[int, int] = {}  # of each linked set's component; pairs go from a set that is reached to a new one
        for i, j in pairs:
            first[j] = first.setdefault(i, i)
        least: dict[int, int] = {}
        for i, root in first.items():
            least[root] = min(docs[i], least.get(root, docs[i]))
        return pa.RecordBatch.from_arrays([pa.array([least[root] for root in first.values()], pa.int64()),
                                           pa.array([docs[i] for i in first], pa.int64())], ["a", "b"])

    for batch in batches:
        for part, doc, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != current:
                if len(docs) > 1:
                    yield links()
                current, docs, sets = part, [], []
            docs.append(doc)
            sets.append(members)
    if len(docs) > 1:
        yield links()


def _blocks(sets: Column, shingles: Column) -> Column:
    """Blocks needed for so many sets and shingles."""
    return F.ceil(F.greatest(sets / BLOCK_SETS, F.coalesce(shingles, F.lit(0)) / BLOCK_SHINGLES)).cast("long")


def dealt(sets: DataFrame, percent: int) -> DataFrame:
    """``doc`` and the ``parts`` in which each set of a large ``family`` must be compared.

    Every set of similar size meets every ``loose`` one in some part; other
    pairs may not meet. Bands of set sizes are so wide that similar sets lie in
    the same or the next band. A part is one block of all sets and one of loose
    sets, so a set is copied once for each block of loose sets near it.
    """
    width = math.log(100 / percent) + 1e-9
    banded = sets.select("doc", "family", "n", "loose", F.floor(F.log("n") / width).cast("long").alias("band"))
    bands = banded.groupBy("family", "band").agg(
        _blocks(F.count("*"), F.sum("n")).alias("all"),
        _blocks(F.count_if("loose"), F.sum(F.when(F.col("loose"), F.col("n")))).alias("free"))
    own = F.col("step") == 0
    plan = bands.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).groupBy(
        "family", (F.col("band") + F.col("step")).alias("band")).agg(
        F.collect_list(F.struct("band", "all", "free")).alias("near"),
        *[F.max(F.when(own, F.col(c))).alias(c) for c in ("all", "free")]).where("all > 0")

    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))
    part = lambda *block_pair: F.xxhash64("family", *block_pair)
    number = lambda blocks: F.pmod(F.xxhash64("doc"), F.col(blocks))
    met = F.flatten(F.transform("near", lambda b: F.concat(
        F.transform(upto(b["free"]), lambda i: part("band", number("all"), b["band"], i)),
        F.when(F.col("loose"), F.transform(upto(b["all"]), lambda i: part(b["band"], i, "band", number("free"))))
        .otherwise(F.array().cast("array<long>")))))
    return banded.join(plan, ["family", "band"]).select(
        "doc", F.array_distinct(met).alias("parts"))


def _links(texts: DataFrame, parts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of each part."""
    # A few documents are looked up where the texts lie, so that only the sets to be compared are shuffled.
    few = parts.count() <= MAX_BROADCAST_KEYS // 2
    groups = (_sets(texts.join(F.broadcast(parts) if few else parts, "doc"), length)
              .select(F.explode("parts").alias("part"), "doc", "members")
              .repartition("part").sortWithinPartitions("part"))
    return groups.mapInArrow(lambda batches: _compared(batches, percent), "a long, b long")


def open_lists(entries: DataFrame) -> DataFrame:
    """Rows ``entry``, ``doc``, ``component`` of the lists that hold several components.

    Each row also gets the ``first`` document of its list and the list's ``size``.
    """
    whole = Window.partitionBy("entry")
    return entries.select(
        "entry", "doc", "component", F.min("doc").over(whole).alias("first"), F.count("*").over(whole).alias("size"),
        F.min("component").over(whole).alias("low"), F.max("component").over(whole).alias("high"),
    ).where("low < high").drop("low", "high")


def _connected(classes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are similar to another; ``classes`` has each set once."""
    entries = classes.select(F.explode("keys").alias("entry"), "doc")
    listed = open_lists(entries.withColumn("component", F.col("doc"))).checkpoint()
    found, before = None, math.inf
    while True:
        families = connected_components(listed.select(F.col("first").alias("a"), F.col("doc").alias("b")))
        whole = Window.partitionBy("family")
        families = families.toDF("doc", "family").join(classes.select("doc", "n"), "doc").withColumn(
            "small", _blocks(F.count("*").over(whole), F.sum("n").over(whole)) <= 1).checkpoint()
        parts = families.where("small").select("doc", F.array("family").alias("parts"))
        left = families.where("not small").count()
        last = left > before / 2
        if left:
            about = listed.groupBy("doc").agg(F.any_value("component").alias("component"), F.sum("size").alias("weight"))
            large = families.where("not small").join(about, "doc")
            if last:
                groups = large.groupBy("family", "component").agg(F.count("*").alias("own"))
                largest = groups.groupBy("family").agg(F.max_by("component", "own").alias("main"))
                loose = large.join(largest, "family").withColumn("loose", F.col("component") != F.col("main"))
            else:
                size = F.floor(F.log("n") / math.log(100 / percent)) if percent < 100 else F.col("n")
                middles = large.groupBy("family", size, F.pmod(F.xxhash64("doc"), F.lit(MIDDLES))).agg(
                    F.max_by("doc", "weight").alias("doc")).select("doc", F.lit(True).alias("middle")).distinct()
                loose = large.join(middles, "doc", "left").withColumn("loose", F.col("middle").isNotNull())
            parts = parts.union(dealt(loose, percent))
        links = _links(texts, parts.checkpoint(), length, percent)
        if found is not None:
            links = links.union(found.select("node", "component"))
        found = connected_components(links)
        if last or not left:
            return found
        before = left
        reached = (families.where("not small").select("doc").distinct()
                   .join(found.withColumnRenamed("node", "doc"), "doc", "left")
                   .withColumn("component", F.coalesce("component", "doc")))
        listed = open_lists(listed.select("entry", "doc").join(reached, "doc")).checkpoint()
        if listed.isEmpty():
            return found


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked if their sets of ``length``-word shingles have an
    intersection of at least ``percent`` percent of their union; words are
    separated by white space and compared with A-Z lower-cased.
    ``component_id`` is the smallest key reachable by links. A document
    without words, or with a null text, is linked with nothing. ``key`` is an
    integer without nulls. Each row gives a row, also where rows repeat a key;
    texts under one key count as linked.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    share = (percent / 100) ** KEY_ORDERS
    keys = math.ceil(math.log(MISS) / math.log(1 - share)) if percent < 100 else 1
    described = _described(docs, key, text, length, keys).checkpoint()
    classes = described.where("n > 0").groupBy("content").agg(
        F.min("doc").alias("doc"), F.any_value("n").alias("n"), F.any_value("keys").alias("keys"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = _connected(classes.select("doc", "n", "keys"), texts, length, percent)

    grouped = classes.select("content", "doc").join(found.withColumnRenamed("node", "doc"), "doc", "left").select(
        "content", F.coalesce("component", "doc").alias("component"))
    return described.join(grouped, "content", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))

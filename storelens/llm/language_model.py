"""Language-model scores from a log-bilinear neural model over the corpus's own counts.

Tokens are the words of a text and one end token. The model predicts a token in
two steps: a log-bilinear network gives the probability of the token's class
after the words before it, and the corpus counts give the token's share of its
class. The most frequent words are classes of their own; all others, known or
not, are classed by their ending, which tells languages and kinds of words apart.

The network adds up the vectors of the last words and compares the sum with the
vectors of all classes. Class vectors are trained by noise-contrastive
estimation on the pairs of classes that follow each other in the whole training
text. Every frequent word then gets the vector that best explains what follows
it anywhere in the text: for that, the sum of the class vectors behind all its
occurrences is enough, so Spark gathers one short sum for each word. One matrix
product for many tokens gives their normalised log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.text_arrays import LOWER, WHITE_SPACE, find_words, mix, separators, text_slices
from storelens.session import run_folder

IN_WORD = separators(WHITE_SPACE)
END = int(mix(np.array([0xE0D], dtype=np.uint64)).view(np.int64)[0])  # stands for the end token
OWN_CLASSES = 128       # frequent words that are classes of their own
ENDINGS = 96            # frequent endings of three bytes that are classes
LAST_BYTES = 32         # classes of all other words
CLASSES = OWN_CLASSES + ENDINGS + LAST_BYTES
FREQUENT = 1 << 18      # words whose counts and vectors every task holds; counts of the others are joined
WIDTH = 16              # of a vector
BEFORE = 6              # words that the next one is predicted from
LEAST_SEEN = 5          # occurrences that give a word a vector of its own, not just its class's
SMOOTHING = 0.1
GATHERED = 1 << 22      # words that a task sums up at a time


class Classes(NamedTuple):
    """Which class a token belongs to."""

    own: np.ndarray      # hashes of the words that are classes of their own, ascending
    endings: np.ndarray  # endings that are classes, ascending


class Corpus(NamedTuple):
    """What the training documents hold."""

    tokens: int          # N
    distinct: int        # V
    words: np.ndarray    # the frequent words' hashes, ascending
    counts: np.ndarray   # their counts
    classes: Classes
    of_words: np.ndarray # class of each frequent word
    shares: np.ndarray   # log10 of the smoothed total of each class
    rest: DataFrame      # word, n of all other words


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, token hashes, endings, bounds) for slices of texts."""
    for first, last, data, offsets in text_slices(column):
        words = find_words(data, offsets, IN_WORD)
        at = words.bounds[1:]
        ending = np.zeros(len(words.ends), dtype=np.int64)
        for back in (1, 2, 3):
            place = words.ends - back
            ending |= np.where(place >= words.starts, LOWER[data[np.maximum(place, 0)]], 0).astype(np.int64) << (8 * back - 8)
        yield (first, last, np.insert(words.hashes.view(np.int64), at, END), np.insert(ending, at, 0),
               words.bounds + np.arange(len(words.bounds)))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of every distinct token of a text column."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            hashes = np.concatenate([h for h, _ in held])
            words, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in held])[at]
            return pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(endings), pa.array(counts)], ["word", "ending", "n"])

        for batch in batches:
            for _, _, tokens, endings, _ in _tokens(batch.column(0)):
                held.append((tokens, endings))
                if sum(len(h) for h, _ in held) > GATHERED:
                    yield summed()
                    held = []
        if held:
            yield summed()

    return texts.mapInArrow(counted, "word long, ending long, n long").groupBy("word").agg(
        F.any_value("ending").alias("ending"), F.sum("n").alias("n"))


def learn_counts(texts: DataFrame) -> Corpus:
    """Count the tokens of all training texts; the counts are written to the shared folder."""
    spark = texts.sparkSession
    path = run_folder(spark, "word_counts")
    word_counts(texts).write.parquet(path)
    table = spark.read.parquet(path)
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The least count that at most FREQUENT words reach; there are fewer distinct counts than such words.
    least, reached = 1, 0
    for n, words in table.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        reached += words
        if reached > FREQUENT:
            least = n + 1
            break
    frequent = table.where(F.col("n") >= least).toPandas().sort_values("word")
    words, counts = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    own = np.sort(words[np.lexsort((words, -counts))[:OWN_CLASSES]])
    others = table.where(~F.col("word").isin(own.tolist())) if len(own) else table
    by_ending = others.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct"))
    top = by_ending.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    classes = Classes(own, np.sort(np.array([row["ending"] for row in top], dtype=np.int64)))
    smoothed = np.full(CLASSES, SMOOTHING)
    last = F.when(F.col("ending").isin(classes.endings.tolist()), F.col("ending")).otherwise(
        -1 - F.col("ending") % 256 % LAST_BYTES)
    for ending, n, distinct in by_ending.groupBy(last).agg(F.sum("n"), F.sum("distinct")).collect():
        at = OWN_CLASSES + (np.searchsorted(classes.endings, ending) if ending >= 0 else ENDINGS - 1 - ending)
        smoothed[at] += n + SMOOTHING * distinct
    of_words = token_classes(words, frequent["ending"].to_numpy(np.int64), classes)
    return Corpus(total[0], total[1], words, counts, classes, of_words, np.log10(smoothed), table.where(F.col("n") < least))


def found_in(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the ascending ``among``, and whether it is there."""
    if not len(among):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def token_classes(tokens: np.ndarray, endings: np.ndarray, classes: Classes) -> np.ndarray:
    """Class of each token: its place among the words with one of their own, or its ending's class."""
    word, is_own = found_in(tokens, classes.own)
    ending, is_frequent = found_in(endings, classes.endings)
    other = np.where(is_frequent, ending, ENDINGS + endings % 256 % LAST_BYTES)
    return np.where(is_own, word, OWN_CLASSES + other)


def classes_before(classes: np.ndarray, bounds: np.ndarray, end_class: int) -> np.ndarray:
    """Class of the token before each one; a text begins after an end token."""
    before = np.concatenate(([end_class], classes[:-1]))
    before[bounds[:-1]] = end_class
    return before


def class_pairs(texts: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each other one in the texts."""
    end_class = int(token_classes(np.array([END]), np.zeros(1, dtype=np.int64), classes)[0])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for batch in batches:
            for _, _, tokens, endings, bounds in _tokens(batch.column(0)):
                own = token_classes(tokens, endings, classes)
                seen += np.bincount(classes_before(own, bounds, end_class) * CLASSES + own, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["pair", "n"])

    rows = texts.mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES * CLASSES)
    counts[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return counts.reshape(CLASSES, CLASSES)


def train(counts: np.ndarray, width: int = WIDTH, noise: int = 20, steps: int = 300,
          rate: float = 0.03) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context vectors, target vectors and biases of a log-bilinear model of the class after each class.

    A class's vector, turned by a context matrix, is compared with the target
    vectors of all classes. Noise-contrastive estimation tells the seen pairs
    from ``noise`` times as many with targets drawn by frequency alone; its
    expectation over all pairs is taken exactly, so no pair is sampled.
    """
    size = len(counts)
    total = max(counts.sum(), 1.0)
    data = counts / total
    drawn = (counts.sum(axis=0) + SMOOTHING) / (counts.sum() + SMOOTHING * size)
    against = noise * data.sum(axis=1, keepdims=True) * drawn
    random = np.random.default_rng(0)
    parameters = [random.normal(0, 0.1, (size, width)), np.eye(width), random.normal(0, 0.1, (size, width)),
                  np.log(drawn)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    # Rows of rare classes would learn slowly, so each class before has the weight of its count's root.
    weight = 1 / np.sqrt(data.sum(axis=1, keepdims=True) + 1 / total)
    for step in range(1, steps + 1):
        context, turn, target, bias = parameters
        turned = context @ turn
        odds = turned @ target.T + bias - np.log(noise * drawn)
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = weight * (against * real - data * (1 - real))
        back = slope @ target
        slopes = [back @ turn.T, context.T @ back, slope.T @ turned, slope.sum(axis=0)]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for i, (p, g, (m, v)) in enumerate(zip(parameters, slopes, moments, strict=True)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            parameters[i] = p - now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-12)
    context, turn, target, bias = parameters
    return context @ turn, target, bias


def log_chances(scores: np.ndarray) -> np.ndarray:
    """Scores less the logarithm of their exponentials' sum: natural log-probabilities, row by row."""
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def next_sums(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the sum of the rows of up to ``BEFORE`` tokens after it in its text, and their number."""
    total = np.concatenate((np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)))
    here = np.arange(1, len(values) + 1)
    upto = np.minimum(here + BEFORE, np.repeat(bounds[1:], np.diff(bounds)))
    return total[upto] - total[here], upto - here


def fitted_vectors(sums: np.ndarray, seen: np.ndarray, target: np.ndarray, bias: np.ndarray,
                   steps: int = 6) -> np.ndarray:
    """The vector of each word under which the classes that were seen after it are likeliest, by Newton's method.

    ``sums`` are the sums of these classes' vectors and ``seen`` their numbers. A word seen rarely stays near zero.
    """
    width = target.shape[1]
    squares = (target[:, :, None] * target[:, None, :]).reshape(len(target), -1)
    vectors = np.zeros((len(sums), width), dtype=sums.dtype)
    one = np.eye(width, dtype=sums.dtype)
    for _ in range(steps):
        chances = np.exp(log_chances(vectors @ target.T + bias))
        mean = chances @ target
        spread = (chances @ squares).reshape(-1, width, width) - mean[:, :, None] * mean[:, None, :]
        slope = sums - seen[:, None] * mean - vectors
        move = np.linalg.solve(seen[:, None, None] * spread + one, slope[:, :, None])[:, :, 0]
        vectors += move / np.maximum(1, np.linalg.norm(move, axis=1, keepdims=True))
    return vectors


def word_vectors(texts: DataFrame, corpus: Corpus, context: np.ndarray, target: np.ndarray,
                 bias: np.ndarray) -> np.ndarray:
    """A vector for each of the corpus's frequent words, from all that follows it in the texts.

    Words with fewer than ``LEAST_SEEN`` occurrences get their class's vector of ``context``.
    """
    spark = texts.sparkSession
    own = np.flatnonzero(corpus.counts >= LEAST_SEEN)
    held = spark.sparkContext.broadcast(
        (corpus.words[own], corpus.classes, target.astype(np.float32), bias.astype(np.float32)))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, classes, target, _ = held.value
        sums = np.zeros((WIDTH + 1, len(words)))
        for batch in batches:
            for _, _, tokens, endings, bounds in _tokens(batch.column(0)):
                after, number = next_sums(target[token_classes(tokens, endings, classes)], bounds)
                at, known = found_in(tokens, words)
                places, at = np.unique(at[known], return_inverse=True)
                for i in range(WIDTH):
                    sums[i, places] += np.bincount(at, after[known, i])
                sums[WIDTH, places] += np.bincount(at, number[known])
        at = np.flatnonzero(sums[WIDTH])
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(row[at].astype(np.float32)) for row in sums)], names)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, target, bias = held.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                columns = np.stack([some.column(i).to_numpy() for i in range(1, WIDTH + 2)], axis=1).astype(np.float32)
                vectors = fitted_vectors(columns[:, :WIDTH], columns[:, WIDTH], target, bias)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (some.column(0).to_numpy(), vectors)], ["at", "vectors"])

    names = ["at", *(f"v{i}" for i in range(WIDTH + 1))]
    sums = texts.mapInArrow(gathered, "at long, " + ", ".join(f"{name} float" for name in names[1:]))
    # Rows are small but costly to fit, so they are spread wider than their size calls for.
    spread = sums.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "at")
    total = spread.groupBy("at").agg(*(F.sum(name).alias(name) for name in names[1:]))
    vectors = context.astype(np.float32)[corpus.of_words]
    for row in total.mapInArrow(fitted, "at binary, vectors binary").collect():  # a row for a thousand words
        vectors[own[np.frombuffer(row["at"], dtype=np.int64)]] = np.frombuffer(
            row["vectors"], dtype=np.float32).reshape(-1, WIDTH)
    return vectors


class Model(NamedTuple):
    """The network's parameters."""

    words: np.ndarray    # hashes of the words with a vector, ascending
    vectors: np.ndarray  # theirs
    other: np.ndarray    # vectors of all other words, by class
    target: np.ndarray   # vectors of the classes
    bias: np.ndarray
    weights: np.ndarray  # of the words before, the nearest first


def token_vectors(tokens: np.ndarray, own: np.ndarray, model: Model) -> np.ndarray:
    """Vector of each token: its own, or that of its class ``own``."""
    at, known = found_in(tokens, model.words)
    vectors = model.vectors[at] if len(model.words) else model.other[own]
    vectors[~known] = model.other[own[~known]]
    return vectors


def context_vectors(tokens: np.ndarray, own: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Weighted sum of the vectors of the words before each token; a text begins after an end token."""
    vectors = token_vectors(tokens, own, model)
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    total = np.zeros_like(vectors)
    for back, weight in enumerate(model.weights, start=1):
        add_before(total, vectors, place, back, weight)
    return total


def add_before(total: np.ndarray, vectors: np.ndarray, place: np.ndarray, back: int, weight: float) -> None:
    """Add to each row the weighted vector of the token ``back`` places before; ``place`` is a token's in its text."""
    moved = weight * vectors[:-back]
    moved[place[back:] < back] = 0
    total[back:] += moved
    total[place == back - 1] += weight * vectors[-1]  # every slice of texts ends with an end token


def class_chances(tokens: np.ndarray, own: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Natural log-probability of each token's class after the words before it."""
    hidden = context_vectors(tokens, own, bounds, model)
    out = np.empty(len(tokens))
    for first in range(0, len(tokens), 2048):  # few enough to stay in the processor's cache
        scores = hidden[first:first + 2048] @ model.target.T
        scores += model.bias
        scores -= scores.max(axis=1, keepdims=True)
        right = scores[np.arange(len(scores)), own[first:first + 2048]]
        out[first:first + 2048] = right - np.log(np.exp(scores, out=scores).sum(axis=1))
    return out


def fit_weights(texts: DataFrame, classes: Classes, model: Model) -> np.ndarray:
    """How much each of the words before counts, fitted on every token of the texts.

    The target vector that a context lets expect is taken as a linear function
    of the context's vector, the one that fits the contexts of single classes
    best. The log-probability of all tokens is then a quadratic function of the
    weights: its terms are sums over the tokens, which Spark adds up, and the
    best weights solve a small system.
    """
    chances = np.exp(log_chances(model.bias[None].astype(np.float64)))[0]
    centred = model.target - chances @ model.target
    expected = np.exp(log_chances(model.other.astype(np.float64) @ model.target.T + model.bias)) @ centred
    often = model.other.T * chances
    slope = np.linalg.solve(often @ model.other + 1e-6 * np.eye(WIDTH), often @ expected)
    # Turned by a root of that function, vectors have their quadratic terms as plain products.
    values, axes = np.linalg.eigh((slope + slope.T) / 2)
    root = axes * np.sqrt(np.maximum(values, 1e-6))
    held = texts.sparkSession.sparkContext.broadcast(
        (classes, model._replace(vectors=model.vectors @ root.astype(np.float32), other=model.other @ root.astype(np.float32)),
         np.linalg.solve(root, centred.T).T.astype(np.float32)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, turned, wanted = held.value
        terms = np.zeros((BEFORE, BEFORE + 1))
        for batch in batches:
            for _, _, tokens, endings, bounds in _tokens(batch.column(0)):
                own = token_classes(tokens, endings, classes)
                vectors = token_vectors(tokens, own, turned)
                place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
                rows = np.zeros((BEFORE + 1, *vectors.shape), dtype=np.float32)
                for back in range(1, BEFORE + 1):
                    add_before(rows[back - 1], vectors, place, back, np.float32(1))
                rows[BEFORE] = wanted[own]
                rows = rows.reshape(BEFORE + 1, -1)
                terms += rows[:BEFORE] @ rows.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms.size)), pa.array(terms.ravel())], ["at", "term"])

    terms = np.zeros(BEFORE * (BEFORE + 1))
    for at, term in texts.mapInArrow(summed, "at long, term double").groupBy("at").agg(F.sum("term")).collect():
        terms[at] = term
    terms = terms.reshape(BEFORE, BEFORE + 1)
    return np.linalg.solve(terms[:, :BEFORE] + np.eye(BEFORE), terms[:, BEFORE] + 1 / BEFORE)


def train_model(texts: DataFrame, corpus: Corpus) -> Model:
    """Train the network, with the weights of the words before, on all texts."""
    context, target, bias = train(class_pairs(texts, corpus.classes))
    vectors = word_vectors(texts, corpus, context, target, bias)
    model = Model(corpus.words, vectors, *(x.astype(np.float32) for x in (context, target, bias)), np.ones(BEFORE))
    return model._replace(weights=fit_weights(texts, corpus.classes, model).astype(np.float32))


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``training`` is true.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies alone) and ``score`` (that of the neural model). A null text
    counts as empty: it has just its end token. Without any training text, all
    words are unknown and classes are equally likely. Rows that repeat a key
    count as one longer document.
    """
    spark = docs.sparkSession
    texts = docs.where(training).select(text)
    corpus = learn_counts(texts)
    held = spark.sparkContext.broadcast((np.log10(corpus.counts + SMOOTHING), corpus.classes, corpus.shares,
                                         train_model(texts, corpus)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, classes, shares, model = held.value
        for batch in batches:
            for first, last, tokens, endings, bounds in _tokens(batch.column(1)):
                own = token_classes(tokens, endings, classes)
                at, known = found_in(tokens, model.words)
                base = np.where(known, logs[at], 0.0) if len(logs) else np.zeros(len(tokens))
                chance = class_chances(tokens, own, bounds, model) / np.log(10)
                chance += np.where(own >= OWN_CLASSES, base - shares[own], 0.0)
                rare = np.flatnonzero(~known)
                docs_here = np.arange(first, last)
                owner = np.searchsorted(bounds, rare, side="right") - 1 + first
                sums = lambda x: np.add.reduceat(x, bounds[:-1])
                pad = np.zeros(len(rare))
                ids = batch.column(0).take(pa.array(np.concatenate([docs_here, owner])))
                # A text's own row has a word of its own, so that these rows spread over all tasks of the join.
                spread = mix(docs_here.astype(np.uint64) + np.uint64(len(tokens))).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.concatenate([spread, tokens[rare]])),
                    pa.array(np.concatenate([np.diff(bounds), np.zeros(len(rare), dtype=np.int64)])),
                    pa.array(np.concatenate([sums(known.astype(np.int64)), np.zeros(len(rare), dtype=np.int64)])),
                    pa.array(np.concatenate([sums(base), pad])), pa.array(np.concatenate([sums(chance), pad]))],
                    ["key", "word", "n_tokens", "n_known", "base", "model"])

    kind = docs.schema[key].dataType.simpleString()
    parts = docs.select(key, text).mapInArrow(
        scored, f"key {kind}, word long, n_tokens long, n_known long, base double, model double")
    is_word = F.col("n_tokens") == 0
    rare = F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).otherwise(0.0)
    all_tokens = float(np.log10(corpus.tokens + SMOOTHING * (corpus.distinct + 1)))
    return (parts.join(corpus.rest.select("word", "n"), "word", "left").groupBy("key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(is_word & F.col("n").isNotNull())).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + rare) - F.sum("n_tokens") * all_tokens).alias("base_score"),
        F.sum(F.col("model") + rare).alias("score")).withColumnRenamed("key", key))

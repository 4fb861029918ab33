"""Mixing a corpus to target weights by soft domain membership.

A naive Bayes classifier, trained on a table of labelled documents, gives each
document a probability of belonging to each domain. Projected-gradient least
squares then finds a nonnegative rate for each document, so that the expected
tokens of every domain match the targets. All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.settled import settled
from storelens.session import ensure_checkpoint_dir

MAX_LABELLED = 10_000  # labelled documents that the classifier is fitted on
MARKERS = 200          # words whose presence it weighs
TOLD = 15.0            # nats that a word must tell about the labelled documents' domains to be a marker
STEPS = 15             # gradient steps at most
NEGLIGIBLE = 0.01      # smallest reaction to prices that a step uses, relative to the largest
CLOSE = 1e-3           # largest distance from a target, as a share of the domain's own tokens, at which the search ends
SCATTERED = 0.5        # what is left of a domain is scattered when its mean probability there fell to this share


def _terms(text: Column) -> Column:
    """Lower-case words of a text; each run of symbols is the word ``#``."""
    plain = F.regexp_replace(F.lower(text), r"[#*$%&|<>]+", " # ")
    return F.split(plain, r"[\s\p{Punct}&&[^#]]+")


def fit_markers(docs: DataFrame, labels: DataFrame, domains: Sequence[str], key: str = "doc_id",
                text: str = "text", domain: str = "domain") -> tuple[list[float], dict[str, list[float]]]:
    """Fit the classifier: scores of the domains for a text without markers, and what each marker word adds.

    ``labels`` has ``key`` and ``domain``; other domains than those named and
    nulls are left out. At most ``MAX_LABELLED`` labels are used, chosen by a
    hash of the key. Markers are the words whose presence tells most about the
    domain.
    """
    chosen = (labels.select(key, F.col(domain).alias("_domain")).where(F.col("_domain").isin(list(domains)))
              .orderBy(F.xxhash64(key), key).limit(MAX_LABELLED))
    known = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)
    words = known.select("_domain", F.explode(F.array_distinct(F.array_append(
        _terms(F.coalesce("_text", F.lit(""))), ""))).alias("word"))  # the empty word is in every text
    present = [F.count_if(F.col("_domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    counts = words.groupBy("word").agg(*present)
    ensure_checkpoint_dir(docs.sparkSession)
    counts = counts.checkpoint()
    totals = list(counts.where("word = ''").drop("word").first() or [0] * len(domains))
    everyone = sum(totals)
    if not everyone:
        return [0.0] * len(domains), {}
    shares = [(F.col(f"n{i}") + 0.5) / (n + 1) for i, n in enumerate(totals)]
    overall = sum((F.col(f"n{i}") for i in range(len(domains))), F.lit(0.5)) / (everyone + 1)
    told = sum((n * (s * F.log(s / overall) + (1 - s) * F.log((1 - s) / (1 - overall)))
                for n, s in zip(totals, shares, strict=True)), F.lit(0.0))
    best = (counts.where("word <> ''").select("word", told.alias("told"), *[s.alias(f"s{i}") for i, s in enumerate(shares)])
            .where(F.col("told") >= TOLD).orderBy(F.desc("told"), "word").limit(MARKERS))
    absent = [F.log(1 - F.col(f"s{i}")) for i in range(len(domains))]
    rows = best.select("word", *[F.log(f"s{i}") - a for i, a in enumerate(absent)], *absent).collect()
    size = len(domains)
    start = [math.log((n + 0.5) / (everyone + 0.5 * size)) + sum(r[1 + size + i] for r in rows)
             for i, n in enumerate(totals)]
    return start, {r[0]: [r[1 + i] for i in range(size)] for r in rows}


def memberships(docs: DataFrame, start: Sequence[float], markers: Mapping[str, Sequence[float]],
                text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (words) and ``membership``, the domains' probabilities in thousandths, to each document."""
    words = list(markers)
    weights = F.create_map(*[x for w in words for x in (F.lit(w), F.array(*map(F.lit, markers[w])))]) if words else None
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("n_tokens", F.size(F.array_remove(F.split(whole, r"[ \t-\r]"), "")).cast("long"))
    score = F.array(*map(F.lit, map(float, start)))
    if words:
        out = out.withColumn("_found", F.array_intersect(_terms(whole), F.array(*map(F.lit, words))))
        score = F.aggregate("_found", score, lambda s, w: F.zip_with(s, F.element_at(weights, w), lambda a, b: a + b))
    out = out.withColumn("_score", score)
    out = out.withColumn("_odds", F.transform("_score", lambda s: F.exp(s - F.array_max("_score"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    out = (out.withColumn("_total", total)
           .withColumn("membership", F.transform("_odds", lambda o: F.round(1000 * o / F.col("_total")).cast("int")))
           .drop("_found", "_score", "_odds", "_total"))
    return settled(out, ["n_tokens", "membership"])


def _rate(steps: Sequence[Sequence[float]]) -> Column:
    """A membership's rate after the ``steps``, each a price for every domain."""
    if not steps:
        return F.lit(1.0)

    def move(rate: Column, prices: Column) -> Column:
        cost = F.aggregate(F.zip_with(prices, F.col("membership"), lambda p, m: p * m / 1000), F.lit(0.0),
                           lambda a, b: a + b)
        return F.greatest(F.lit(0.0), rate - cost)

    return F.aggregate(F.array(*[F.array(*map(F.lit, map(float, s))) for s in steps]), F.lit(1.0), move)


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], key: str = "doc_id",
                   text: str = "text", domain: str = "domain", total: float | None = None) -> DataFrame:
    """``key``, ``n_tokens``, ``membership`` and ``rate`` of each document.

    ``targets`` names the domains and their weights. ``membership`` holds the
    document's probability of each, in thousandths and in that order, and
    ``rate`` how often it should be drawn. Over all documents, the rates times
    tokens times probabilities come as close to each domain's target as
    nonnegative rates can, however rare the domain is; a small chance of an
    unwanted domain alone keeps no document out. ``total`` is the number of
    expected tokens. By default it is such that the domain of the largest weight
    keeps its tokens.

    Rates start at one and change by the gradient over the documents' tokens,
    so equal memberships get equal rates: the search runs over the distinct
    memberships, whose number is bounded. A null text has no tokens. Without
    any labels all domains are equally likely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    domains = list(targets)
    start, markers = fit_markers(docs, labels, domains, key, text, domain)
    members = memberships(docs.select(key, text), start, markers, text).drop(text).checkpoint()
    profiles = members.groupBy("membership").agg(F.sum("n_tokens").alias("tokens")).coalesce(8).checkpoint()

    size = range(len(domains))
    share = [F.coalesce(F.get("membership", F.lit(i)) / 1000, F.lit(0.0)) for i in size]

    def totals(steps: Sequence[Sequence[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected tokens of each domain, its mean probability where they lie, and how the tokens react to prices.

        Only documents whose rates can still fall react.
        """
        rated = profiles.withColumn("rate", _rate(steps))
        drawn, moving = F.col("tokens") * F.col("rate"), F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
        row = rated.agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in (
            *[drawn * s for s in share], *[drawn * s * s for s in share], *[moving * s * t for s in share for t in share])]).first()
        held, squares, reaction = np.split(np.array(row, dtype=float), [len(domains), 2 * len(domains)])
        return held, squares / np.maximum(held, 1e-9), reaction.reshape(len(domains), -1)

    weights = np.array([targets[d] for d in domains], dtype=float) / sum(targets.values())
    held, purity, reaction = totals([])
    if total is None:
        total = float(held[weights.argmax()] / weights.max())
    own, least = np.maximum(held, 1.0), SCATTERED * purity
    steps: list[list[float]] = []
    before = np.inf
    while len(steps) < STEPS:
        # A surplus that is scattered over other domains' documents stays: removing it would remove those.
        excess, moving = held - total * weights, reaction.sum(axis=0)
        active = np.flatnonzero((moving > 0) & ((excess < 0) | (purity > least)))
        distance = (np.abs(excess) / own)[active].max(initial=0.0)
        if distance <= CLOSE or distance > 0.99 * before:
            break  # met, or as close as nonnegative rates come
        before = distance
        # The gradient, scaled by how strongly the domains' totals react to it, each measured by the domain's own
        # tokens, so that a rare domain counts as much as a frequent one. Directions that hardly move any total
        # are left alone: they'd take rates far for next to nothing.
        unit = np.sqrt(moving[active])
        prices = np.zeros(len(domains))
        prices[active] = np.linalg.lstsq(reaction[np.ix_(active, active)] / np.outer(unit, unit), excess[active] / unit,
                                        rcond=NEGLIGIBLE)[0] / unit
        steps.append(prices.tolist())
        held, purity, reaction = totals(steps)
    return settled(members.withColumn("rate", _rate(steps)), ["rate"])

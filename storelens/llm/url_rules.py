"""URL filters: all wildcard rules matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL: ``*`` stands for any run of
characters, ``^`` for any run without a slash, ``?`` for one character. The rules lie side by side in one long bit
mask of 64-bit words, one bit for each character position of each rule. Reading
one character of every URL shifts and masks these words once, so the cost
depends on the URLs' length and the number of mask words, not on the number of
rules tried one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_CELLS = 1 << 20  # URL characters or state words held by one step of the matcher


class UrlRule(NamedTuple):
    """A verdict for URLs that fit any of ``globs``; among fitting rules the largest ``rank`` decides."""

    name: str
    verdict: str
    globs: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule like ``example.org/es/``: that host and its subdomains, paths that start so.

    Longer rules rank above shorter ones, and all of them above patterns.
    """
    literal = "".join(f"[{c}]" if c in "*^?[" else c for c in site)
    return UrlRule(site, verdict, (f"{literal}*", f"^.{literal}*"), 1_000_000 + len(site))


class GlobAutomaton:
    """Shift-And over many globs, packed into words of 64 bits.

    Bit j of the state is set when the first characters of its glob, up to
    that position, fit what has been read so far. ``[c]`` is a literal ``c``.
    """

    def __init__(self, globs: Sequence[str]):
        items: list[tuple[str | None, str]] = []  # (character or None for any, wildcard run after it)
        self.starts, self.accepts = [], []
        for glob in globs:
            self.starts.append(len(items))
            items.append((None, ""))  # the state before any character
            i = 0
            while i < len(glob):
                if glob[i] in "*^":
                    items[-1] = (items[-1][0], "*" if "*" in (glob[i], items[-1][1]) else "^")
                elif glob[i] == "[" and glob[i + 2:i + 3] == "]":
                    items.append((glob[i + 1], ""))
                    i += 2
                else:
                    items.append((None if glob[i] == "?" else glob[i], ""))
                i += 1
            self.accepts.append(len(items) - 1)
        self.words = -(-len(items) // 64)
        characters = sorted({"/"} | {c for c, _ in items if c is not None})
        self.alphabet = np.array([ord(c) for c in characters], dtype=np.uint32)
        first = set(self.starts)
        # Row 0 holds for characters that no glob names.
        self.fits = np.stack([self._pack(j for j, (c, _) in enumerate(items) if j not in first and c in (None, x))
                              for x in [None, *characters]])
        self.repeats = np.stack([self._pack(j for j, (_, run) in enumerate(items) if run == "*" or run == "^" and x != "/")
                                 for x in [None, *characters]])
        self.initial = self._pack(self.starts)

    def _pack(self, positions: Iterable[int]) -> np.ndarray:
        mask = [0] * self.words
        for j in positions:
            mask[j // 64] |= 1 << (j % 64)
        return np.array(mask, dtype=np.uint64)

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """A boolean row for each text with a column for each glob: whether the whole text fits it."""
        coded = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
        lengths = np.array([len(c) for c in coded], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        flat = np.concatenate(coded) if len(coded) else np.zeros(0, dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, flat), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[at] == flat, at + 1, 0)
        state = np.tile(self.initial, (len(texts), 1))
        begins = (ends - lengths)[order]
        sizes = -lengths[order]
        for i in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(sizes, -i, side="left"))  # texts longer than i
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            read = symbols[begins[:live] + i]
            state[:live] = (moved & self.fits[read]) | (now & self.repeats[read])
        found = np.empty((len(texts), len(self.accepts)), dtype=bool)
        for g, j in enumerate(self.accepts):
            found[order, g] = (state[:, j // 64] >> np.uint64(j % 64)) & np.uint64(1) != 0
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    The globs are matched against host followed by path. The fitting rule of
    the highest rank decides, of equal ranks the first; without any, ``rule``
    is null and ``verdict`` is ``default``. A null or malformed URL has an
    empty host and path. Existing columns of these names are replaced.
    """
    automaton = GlobAutomaton([g for rule in rules for g in rule.globs])
    by_rank = sorted(range(len(rules)), key=lambda r: -rules[r].rank)
    columns = {}
    for r, rule in enumerate(rules):
        start = sum(len(x.globs) for x in rules[:r])
        columns[r] = range(start, start + len(rule.globs))
    names = pa.array([rules[r].name for r in by_rank] + [None], pa.string())
    verdicts = pa.array([rules[r].verdict for r in by_rank] + [default], pa.string())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("_url")).to_pylist()
            winners = np.full(len(texts), len(rules), dtype=np.int64)
            first = 0
            while first < len(texts):
                last, cells = first, 0
                while last < len(texts) and (last == first or cells < BATCH_CELLS):
                    cells += len(texts[last]) + automaton.words
                    last += 1
                found = automaton.match(texts[first:last])
                for place in reversed(range(len(by_rank))):
                    fits = found[:, list(columns[by_rank[place]])].any(axis=1)
                    winners[first:last][fits] = place
                first = last
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_url"]
            yield pa.RecordBatch.from_arrays(
                [*kept, names.take(pa.array(winners)), verdicts.take(pa.array(winners))], names=out.names)

    host, path = host_and_path(F.col(url))
    base = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    out = base.schema.add("rule", "string").add("verdict", "string")
    return base.withColumn("_url", F.concat("host", "path")).mapInArrow(judged, out)

"""URL filtering by glob rules, all matched at once with a bit-parallel automaton.

A glob is literal characters, ``*`` (any run without ``/``) and ``**`` (any run).
Every rule owns a stretch of bits, one for each matched prefix, and the
stretches are packed into 64-bit words. One step shifts all bits and masks them
with those that accept the next character, so a URL is read once however many
rules there are; a wildcard is a bit that stays set. The automaton runs over a
whole column of URLs at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"]


class Automaton:
    """Shift-And masks of several globs over UTF-8 bytes."""

    def __init__(self, globs: Sequence[str]):
        starts, accepts, literals, loops, at = [], [], [], [], 0
        for glob in globs:
            starts.append(at)
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.S):
                if part in (b"*", b"**"):
                    loops.append((at, part == b"**"))
                else:
                    at += 1
                    literals.append((at, part[0]))
            accepts.append(at)
            at += 1
        self.width = at // 64 + 1
        self.start = self._mask(starts)
        self.accept = [divmod(a, 64) for a in accepts]
        self.step = np.stack([self._mask([b for b, c in literals if c == char]) for char in range(256)])
        self.stay = np.stack([self._mask([b for b, deep in loops if deep or char != ord("/")])
                              for char in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.width, np.uint64)
        for b in bits:
            out[b // 64] |= np.uint64(1 << (b % 64))
        return out

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text and a column for each glob: does it match the whole text?"""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")  # those still being read come first
        offsets = (np.cumsum(lengths) - lengths)[order]
        data, lengths = np.frombuffer(b"".join(texts), np.uint8), lengths[order]
        state = np.repeat(self.start[None], len(texts), 0)
        active = len(texts)
        for t in range(int(lengths[0]) if len(texts) else 0):
            while lengths[active - 1] <= t:
                active -= 1
            chars, now = data[offsets[:active] + t], state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.step[chars]) | (now & self.stay[chars])
        found = np.empty((len(texts), len(self.accept)), bool)
        for i, (word, bit) in enumerate(self.accept):
            found[order, i] = (state[:, word] >> np.uint64(bit)) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of any such columns.

    The longest rule that fits ``url`` gives the verdict (of equally long ones,
    the first); ``rule`` is null and the verdict ``default`` where none fits, as for null urls.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = Automaton([g for r in ranked for g in r.globs()]) if ranked else None

    @F.pandas_udf("int")
    def best_rule(urls: pd.Series) -> pd.Series:
        found = automaton.matches([u.encode() for u in urls])
        fits = found[:, 0::2] | found[:, 1::2]
        return pd.Series(np.where(fits.any(1), fits.argmax(1), -1).astype(np.int32))

    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not ranked:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    names, verdicts = (F.array(*[F.lit(getattr(r, a)) for r in ranked]) for a in ("name", "verdict"))
    return (judged.withColumn("_rule", best_rule(F.concat("host", "path")))
            .withColumns({"rule": F.when(F.col("_rule") >= 0, F.get(names, F.col("_rule"))),
                          "verdict": F.when(F.col("_rule") >= 0, F.get(verdicts, F.col("_rule"))).otherwise(default)})
            .drop("_rule"))

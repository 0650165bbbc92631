"""Allow or block URLs by the longest matching rule in a trie.

The trie goes down the labels of a host from its end (``org``, then
``example``), then down the segments of a path. A rule's last segment may be
the beginning of a URL's segment, as rules are prefixes of paths. The rules
are one broadcast value, so their number is checked; URLs are matched in
place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The trie is sent to every executor.
MOST_RULES = 2_000_000

Rule = tuple[str, str, str]


class RuleTrie:
    """Nested nodes by host label, then by path segment; a node may end a rule."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        self.longest_end = 0
        for number, (verdict, host, path) in enumerate(rules):
            if number >= MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules don't fit a broadcast trie")
            node = self.root
            for label in reversed(host.split(".")) if host else ():
                node = node.setdefault(("host", label), {})
            *whole, last = path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            self.longest_end = max(self.longest_end, len(last))
            # Rules by the beginning of a segment; of equal rules the first counts.
            node.setdefault("ends", {}).setdefault(last, (len(host) + len(path), host + path, verdict))

    def match(self, host: str, path: str) -> tuple[int, str, str] | None:
        """Length, text and verdict of the longest rule for a host and path; None if no rule fits."""
        best = None
        labels, segments = host.split(".")[::-1], path.split("/")
        node = self.root
        for label in [*labels, None]:
            inner = node
            for segment in segments:
                ends = inner.get("ends", {})
                for n in range(min(len(segment), self.longest_end) + 1) if ends else ():
                    found = ends.get(segment[:n])
                    if found and (best is None or found[0] > best[0]):
                        best = found
                if (inner := inner.get(("path", segment))) is None:
                    break
            if (node := node.get(("host", label))) is None:
                break
        return best


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (each replaces a column of that name).

    Rules are ``(verdict, host, path)``. One fits its host and all subdomains
    where the URL's path starts with its path; the longest counts. Without a
    fitting rule ``rule`` is null and the verdict is ``default``. Null URLs and
    those without ``://`` have an empty host and path.
    """
    trie = RuleTrie(rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            found = [trie.match(h, p) or (0, None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
            columns = [pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.string())]
            yield pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).withColumn("rule", judge("host", "path"))
    return pages.withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule"))

"""Allow and block lists for urls, looked up in a trie.

The trie's first levels are the host's labels from the right (``com``,
``example``, ``blog``), below a host come the path's segments.  A rule for a
host also covers its subdomains, and its path covers every path that begins
with it, so a rule's last segment may be cut anywhere.  Of all rules that fit
a url, the longest decides, whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    host: str
    path: str
    allow: bool


class _Node:
    """``next``: by whole label or segment. ``ends``: rules by the beginning of the next segment."""

    __slots__ = ("ends", "longest", "next", "paths")

    def __init__(self) -> None:
        self.next: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: dict[str, tuple[str, str]] = {}
        self.longest = 0


class UrlTrie:
    """Rules over reversed host labels, then path segments."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for host, path, allow in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.next.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *whole, last = path.split("/")
            for segment in whole:
                node = node.next.setdefault(segment, _Node())
            verdict = "allow" if allow else "block"
            if node.ends.get(last, ("", ""))[1] != "block":  # of two equal rules the blocking one holds
                node.ends[last] = (host + path, verdict)
            node.longest = max(node.longest, len(last))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict; of equally long ones, that of the longer host."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            if node.paths and (found := self._below(node.paths, path)) and (not best or len(found[0]) >= len(best[0])):
                best = found
        return best

    @staticmethod
    def _below(node: _Node, path: str) -> tuple[str, str] | None:
        best = None
        for segment in path.split("/"):
            for n in range(min(node.longest, len(segment)), -1, -1):
                if segment[:n] in node.ends:
                    best = node.ends[segment[:n]]
                    break
            node = node.next.get(segment)
            if node is None:
                break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null and for strings without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", default_allow: bool = True, max_rules: int = 1_000_000) -> DataFrame:
    """One row per page: key, ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``.

    Pages that no rule fits (null and malformed urls too) get the default
    verdict and a null rule.  The list is broadcast, so it may hold
    ``max_rules`` rules at most.  Other columns of ``pages`` are not read.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than the {max_rules} that may be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        none = (None, "allow" if default_allow else "block")
        for host, path in parts:
            yield pd.DataFrame([trie.value.find(*x) or none for x in zip(host, path)], columns=["rule", "verdict"], dtype=object)

    host, path = url_parts(F.col(url))
    split = pages.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
    return split.withColumn("found", look_up("host", "path")).select(key, "host", "path", "found.rule", "found.verdict")

"""Allow or block URLs by host and path, using a trie that is broadcast to the executors."""

import string
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

from tidemark.llm.rows import with_struct_fields

Verdict = Literal["allow", "block"]

# About 400,000 typical rules, whose trie uses roughly 200 MB in each Python worker.
MAX_RULE_CHARACTERS = 8 * 2**20

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule as a list would show it, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(slots=True)
class _Node:
    # Edges are host labels, followed by path segments with a trailing slash. Labels never contain a slash.
    children: dict[str, "_Node"] = field(default_factory=dict)
    # Rules that end at this node, keyed by the path suffix after the last slash.
    rules: dict[str, Rule] = field(default_factory=dict)
    longest_rest: int = -1


class RuleTrie:
    """A trie of rules keyed by reversed host labels, then path segments. Lookup cost is independent of the rule count.

    The longest match wins: the rule with the most host labels, and among those the one with the longest path. If the
    same entry is both allowed and blocked, it is blocked.
    """

    def __init__(
        self, rules: Iterable[Rule], max_characters: int = MAX_RULE_CHARACTERS
    ):
        self._root = _Node()
        n_characters = 0
        for verdict, host, path in rules:
            if verdict not in ("allow", "block") or not host or "/" in host:
                raise ValueError(f"Not a rule: {verdict!r} for host {host!r}")
            n_characters += len(host) + len(path)
            if n_characters > max_characters:
                raise ValueError(
                    f"The rules have over {max_characters} characters, too many to broadcast"
                )
            self._add(Rule(verdict, host.translate(_LOWER_CASE), path))

    def match(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, or None if no rule matches."""
        node, longest_match = self._root, None
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                break
            longest_match = _match_path(node, path) or longest_match
        return longest_match

    def _add(self, rule: Rule) -> None:
        *segments, suffix = rule.path.split("/")
        node = self._root
        for edge in [
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = node.children.setdefault(edge, _Node())
        if rule.verdict == "block" or suffix not in node.rules:
            node.rules[suffix] = rule
        node.longest_rest = max(node.longest_rest, len(suffix))


def extract_host(url: Column) -> Column:
    """Extract the host and any port, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: RuleTrie, default: Verdict = "allow", url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict``, replacing any columns of those names.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are null or have
    no ``://``, whose host and path are empty. Rows are evaluated independently, regardless of length or
    duplicates. No shuffle is needed, so frequent hosts do not cause skew.
    """
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(rules)

    @arrow_udf("rule string, verdict string")
    def match_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(broadcast_rules.value.match, hosts.to_pylist(), paths.to_pylist())
        )
        names = pa.array([rule.name if rule else None for rule in matches], pa.string())
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    parsed_df = pages.withColumns(
        {"host": extract_host(col(url_col)), "path": extract_path(col(url_col))}
    )
    return with_struct_fields(
        parsed_df, match_rules_udf("host", "path"), ["rule", "verdict"]
    )


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_idx), lit(""))


def _match_path(node: _Node, path: str) -> Rule | None:
    longest_match = None
    for segment in path.split("/"):
        for length in range(min(len(segment), node.longest_rest) + 1):
            longest_match = node.rules.get(segment[:length], longest_match)
        if (node := node.children.get(f"{segment}/")) is None:
            break
    return longest_match

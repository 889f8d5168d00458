"""Allow or block URLs, using an inverted index to check each URL against only a few rules.

A rule consists of a regular expression and the literal tokens that every match must contain. It is
indexed by whichever of those tokens is rarest in the input URLs. Each URL's tokens are used to look
up candidate rules, and only those are evaluated. Matching uses RE2, so it runs in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
)

from vaxtally.llm.batches import with_arrow_columns, cache_per_worker, split_runs
from vaxtally.llm.corpus import text_or_empty

ALLOW, BLOCK = "allow", "block"

MAX_RULES = 1_000_000

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_SEPARATOR_PATTERN = "[^A-Za-z0-9]"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A URL filter rule. Site rules match host and path; others match the full lowercased URL."""

    name: str
    verdict: str
    expression: str
    tokens: tuple[str, ...]
    is_site: bool


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule that matches the prefix ``path`` on a host and all its subdomains."""
    if not path.startswith("/"):
        raise ValueError(f"A path must start with a slash: {path!r}")
    name = _ascii_lower(host) + path
    return Rule(
        name,
        verdict,
        rf"^([^/]*\.)?{_escape_regex(name)}",
        _whole_tokens(f"^{name}"),
        True,
    )


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build a case-insensitive rule that matches URLs containing ``pattern``.

    ``*`` matches any text. ``^`` matches the start or end of the URL, or a single character that
    is not an ASCII letter or digit.
    """
    wildcards = {"*": ".*", "^": f"(^|{_SEPARATOR_PATTERN}|$)"}
    parts = re.split(r"([*^])", _ascii_lower(pattern))
    expression = "(?s)" + "".join(
        wildcards.get(part) or _escape_regex(part) for part in parts
    )
    return Rule(pattern, verdict, expression, _whole_tokens(pattern), False)


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def _escape_regex(text: str) -> str:
    return re.sub(r"[\\.+*?()|\[\]{}^$]", r"\\\g<0>", text)


def _whole_tokens(pattern: str) -> tuple[str, ...]:
    """Extract complete tokens. Those next to ``*`` or at either end may be partial, so skip them."""
    return tuple(
        re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", _ascii_lower(pattern))
    )


SITE_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)

# Block gambling, adult, spam and advertising URLs, and pages with no prose content.
PATTERN_RULES = (
    pattern_rule(BLOCK, "^casino^"),
    pattern_rule(BLOCK, "^poker^"),
    pattern_rule(BLOCK, "^bets^"),
    pattern_rule(BLOCK, "^adult^"),
    pattern_rule(ALLOW, "^adult-education^"),
    pattern_rule(BLOCK, "^porn^"),
    pattern_rule(BLOCK, "^xxx^"),
    pattern_rule(BLOCK, "^spam^"),
    pattern_rule(BLOCK, "^cheap-pills^"),
    pattern_rule(BLOCK, "^ads^"),
    pattern_rule(BLOCK, "/banner/*.gif^"),
    pattern_rule(BLOCK, "/login^"),
    pattern_rule(BLOCK, "/cart^*checkout^"),
    pattern_rule(BLOCK, "^sessionid="),
)


def judge(
    pages: DataFrame,
    rules: Sequence[Rule] = SITE_RULES + PATTERN_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the matching site ``rule`` and ``pattern``, and the ``verdict``.

    The longest matching site rule takes precedence, with ties going to the block rule. If no site
    rule matches, allow patterns override block patterns. If nothing matches, ``default`` applies.

    The host is the text from the first ``://`` to the next ``/``, ``?`` or ``#``, including the
    port, with ASCII letters lowercased. Host and path are empty if ``url`` is null or has no
    ``://``. All rows are returned, including duplicates, and empty input gives empty output.
    Existing columns with the same name as an output column are overwritten.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"Every task holds the rules, so there may be at most {MAX_RULES}"
        )
    sorted_rules = sorted(rules, key=_precedence)
    rule_ids_by_token = index_by_rarest_token(pages, sorted_rules)
    get_index = cache_per_worker(
        pages.sparkSession,
        _RuleIndex,
        [tuple(rule) for rule in sorted_rules],
        rule_ids_by_token,
        default,
    )

    url = text_or_empty("url")
    input_cols = [
        url,
        *(regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)),
    ]
    schema = "host string, path string, rule string, pattern string, verdict string"
    return with_arrow_columns(
        pages, input_cols, lambda *arrays: get_index().judge(*arrays), schema
    )


def index_by_rarest_token(
    pages: DataFrame, rules: Sequence[Rule]
) -> dict[str, list[int]]:
    """Group rule indices by each rule's rarest token, or by the empty string if it has none."""
    rule_tokens = sorted({token for rule in rules for token in rule.tokens})
    lookup = pages.sparkSession.createDataFrame(
        pa.table({"token": pa.array(rule_tokens, "string")})
    )
    url_tokens = regexp_extract_all(text_or_empty("url"), lit(_TOKEN_PATTERN), 0)
    tokens = pages.select(explode(url_tokens).alias("token")).select(
        lower("token").alias("token")
    )
    token_counts = (
        tokens.join(broadcast(lookup), "token", "left_semi").groupBy("token").count()
    )
    frequencies = dict(token_counts.collect())

    rule_ids_by_token = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        rarest = min(
            rule.tokens,
            key=lambda token: (frequencies.get(token, 0), token),
            default="",
        )
        rule_ids_by_token[rarest].append(rule_id)
    return dict(rule_ids_by_token)


def _precedence(rule: Rule) -> tuple[int, bool]:
    return (
        (-len(rule.name), rule.verdict == ALLOW)
        if rule.is_site
        else (0, rule.verdict == BLOCK)
    )


class _RuleIndex:
    """Per-worker inverted index over rules sorted by precedence."""

    def __init__(
        self, rules: list[tuple], rule_ids_by_token: dict[str, list[int]], default: str
    ):
        self.rules = [Rule(*rule) for rule in rules]
        self.tokens = pa.array(list(rule_ids_by_token), pa.string())
        self.shelves = list(rule_ids_by_token.values())
        self.names = pa.array([*(rule.name for rule in self.rules), None], pa.string())
        self.verdicts = pa.array([*(rule.verdict for rule in self.rules), default])

    def judge(self, urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> list[pa.Array]:
        urls = pc.ascii_lower(urls)
        hosts = pc.ascii_lower(hosts)
        sites = pc.binary_join_element_wise(hosts, paths, "")
        best_site, best_pattern = np.full((2, len(urls)), len(self.rules))
        for bucket_id, candidates in self._fetches(urls):
            rows = np.unique(candidates["row"])
            for rule_id in self.shelves[bucket_id]:
                rule = self.rules[rule_id]
                targets, best = (
                    (sites, best_site) if rule.is_site else (urls, best_pattern)
                )
                is_match = pc.match_substring_regex(targets.take(rows), rule.expression)
                np.minimum.at(
                    best, rows[is_match.to_numpy(zero_copy_only=False)], rule_id
                )

        verdicts = self.verdicts.take(np.minimum(best_site, best_pattern))
        return [
            hosts,
            paths,
            self.names.take(best_site),
            self.names.take(best_pattern),
            verdicts,
        ]

    def _fetches(self, urls: pa.Array) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield each index bucket's id with the rows whose URL contains its token.

        A slash is prepended so that every URL has the empty token and is checked against the
        rules that have no tokens.
        """
        tokens = pc.split_pattern_regex(
            pc.binary_join_element_wise("", urls, "/"), _SEPARATOR_PATTERN
        )
        pairs = {
            "shelf": pc.index_in(tokens.flatten(), self.tokens),
            "row": pc.list_parent_indices(tokens),
        }
        candidates = pa.record_batch(pairs).drop_null().sort_by("shelf")
        return split_runs(candidates, candidates["shelf"].to_numpy())

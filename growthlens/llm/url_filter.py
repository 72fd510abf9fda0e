"""Allow or block pages using URL rules.

An automaton takes one step per URL for every 64 bytes of rules, so a single automaton for a million
rules would be too slow. However, a rule can only match hosts that end in its literal domain. For each
batch of URLs, only the rules for domains in that batch are compiled into small automata, and each runs
only on the URLs of its own domains. Rules without a literal domain are matched against every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)
from xxhash import xxh3_64_intdigest

from growthlens.llm.arrays import slice_by_size, lengths_to_bounds, flatten_bytes
from growthlens.llm.frames import temp_column_name, stored, with_arrow_column
from growthlens.llm.wildcards import NO_MATCH, WildcardAutomaton
from growthlens.runtime import scratch_folder

ALLOW, BLOCK = "allow", "block"

# Maximum pattern bytes per broadcast. With names and the index, the total size is about three times this.
MAX_BROADCAST_BYTES = 32 << 20

# Domains share an automaton up to this rule count. The byte limit is a soft cap on pattern size per automaton.
_RULES_PER_AUTOMATON = 64
_AUTOMATON_BYTES = 1 << 16
_MATCH_RESULT_SCHEMA = "struct<rule: string, verdict: string>"
# Matches through the last label with a wildcard, or the whole string if a wildcard could extend past the host.
_NOT_LITERAL = re.compile(r".*(?:\*\*|/).*|.*[*?\\][^.]*\.?", re.DOTALL)
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for `host` and its subdomains, limited to paths that start with `path`.

    Both fields support the wildcards of `growthlens.llm.wildcards`.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The rule as written, such as `example.org/es/`."""
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """The glob pattern for canonical URLs, which consist of a dot, the host, a slash delimiter and the path."""
        return f"*.{self.host.translate(_LOWER)}/{self.path}**"

    @property
    def domain(self) -> str:
        """The literal domain suffix that every matching host must have, or an empty string if there is none."""
        wildcard_prefix = _NOT_LITERAL.match(self.host)
        return self.host[wildcard_prefix.end() if wildcard_prefix else 0 :].translate(
            _LOWER
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its longest matching `rule`, and the `verdict`.

    The host follows the first `://`, with A-Z lowercased, and the path excludes any query or
    fragment. Ties in rule length go to block rules, then to the earlier rule. If no rule matches, the
    verdict is `default`. No shuffle is required. Rules beyond `max_broadcast_bytes` (about a million rules)
    are applied to the still unmatched pages in additional passes, with the same result.

    A url that is null or has no `://` gets an empty host and path. Rows are classified independently, so
    null ids, duplicate rows and empty tables pass through. The four output columns are overwritten if
    they exist; all others are preserved.
    """
    spark = pages.sparkSession
    result_col = temp_column_name("outcome")
    match_col = temp_column_name("found")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    classified = pages.withColumns(
        {"host": host, "path": path, result_col: lit(None).cast(_MATCH_RESULT_SCHEMA)}
    )
    unmatched_url = when(
        col(result_col).isNull(), concat(lit("."), "host", lit("/"), "path")
    ).cast("binary")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    for rule_slice in slice_by_size(
        lengths_to_bounds([len(rule.pattern.encode()) for rule in sorted_rules]),
        max_broadcast_bytes,
    ):
        if rule_slice.start:
            classified = stored(classified, scratch_folder(spark, "url-verdicts"))
        classify = partial(
            _classify_batch,
            spark.sparkContext.broadcast(RuleIndex(sorted_rules[rule_slice])),
        )
        classified = with_arrow_column(
            classified, match_col, classify, unmatched_url, _MATCH_RESULT_SCHEMA
        )
        classified = classified.withColumn(
            result_col, coalesce(result_col, match_col)
        ).drop(match_col)
    verdict = coalesce(col(result_col).verdict, lit(default))
    return classified.withColumns(
        {"rule": col(result_col).rule, "verdict": verdict}
    ).drop(result_col)


def _classify_batch(index: Broadcast[RuleIndex], urls: pa.Array) -> pa.Array:
    return index.value.judge(urls)


class RuleIndex:
    """Rules in precedence order, indexed by domain hash. A hash collision only adds an extra candidate rule."""

    def __init__(self, sorted_rules: Sequence[Rule]):
        self._patterns = pa.array([rule.pattern for rule in sorted_rules], pa.string())
        columns = [
            [rule.name for rule in sorted_rules],
            [rule.verdict for rule in sorted_rules],
        ]
        self._outcomes = pa.StructArray.from_arrays(columns, ["rule", "verdict"])
        domains = [rule.domain.encode() for rule in sorted_rules]
        self._most_labels = max(domain.count(b".") + 1 for domain in domains)
        hashes = np.fromiter(map(xxh3_64_intdigest, domains), np.uint64, len(domains))
        self._by_domain = hashes.argsort().astype(np.int32)
        self._hashes = hashes[self._by_domain]

    def judge(self, urls: pa.Array) -> pa.StructArray:
        """Return the name and verdict of the first matching rule for each canonical URL, or null if none matches."""
        sentinel = len(self._patterns)
        best_match = np.full(len(urls), sentinel)
        for rule_ids, rows in self._contests(urls):
            patterns = self._patterns.take(rule_ids)
            texts = flatten_bytes(urls.take(rows))
            for rule_slice in slice_by_size(
                flatten_bytes(patterns)[1], _AUTOMATON_BYTES
            ):
                matches = WildcardAutomaton(
                    patterns[rule_slice].to_pylist()
                ).first_match(*texts)
                best_match[rows] = np.minimum(
                    best_match[rows],
                    np.where(
                        matches == NO_MATCH, sentinel, rule_ids[rule_slice][matches]
                    ),
                )
        return self._outcomes.take(pa.array(best_match, mask=best_match == sentinel))

    def _contests(self, urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of candidate rules, each with the rows whose host falls under one of the rules' domains."""
        rows_by_domain = defaultdict(list)
        for row, url in enumerate(urls.to_pylist()):
            if url is not None:
                labels = url.partition(b"/")[0].rsplit(b".", self._most_labels)
                for start in range(1, len(labels) + 1):
                    rows_by_domain[b".".join(labels[start:])].append(row)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, rows_by_domain), np.uint64, len(rows_by_domain)
        )
        starts, stops = (
            self._hashes.searchsorted(hashes, side).tolist()
            for side in ("left", "right")
        )
        rule_ids, rows = [], []
        for start, stop, domain_rows in zip(starts, stops, rows_by_domain.values()):
            if rule_ids and len(rule_ids) + stop - start > _RULES_PER_AUTOMATON:
                yield np.unique(rule_ids), np.unique(rows)
                rule_ids, rows = [], []
            if start < stop:
                rule_ids += self._by_domain[start:stop].tolist()
                rows += domain_rows
        if rule_ids:
            yield np.unique(rule_ids), np.unique(rows)

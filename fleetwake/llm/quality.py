"""Rule-based quality filtering: compute text metrics once and reuse them across policies.

The rule results hold each document's metrics and a bitmask of the rules it fails. A policy is a pair of
masks over those bits. Applying another policy or running a rule ablation needs only the rule results,
not the texts. Most rules follow Rae et al. (2021) and Raffel et al. (2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import let, named_columns
from fleetwake.llm.blocked_words import DEFAULT_BLOCKED_WORDS, tokenize_words
from fleetwake.llm.rows import unnest_columns, nest_columns

REPEAT_WINDOW_WORDS = 8

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_blocked_words",
    "n_lines",
    "n_dup_lines",
    "n_letters",
    "n_capitals",
    "n_symbols",
    "n_exclamations",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Rule(IntFlag):
    """Bit flags for the quality rules. Persisted results depend on them, so a changed rule needs a new bit."""

    TOO_SHORT = 1 << 0
    REPEATED_PASSAGES = 1 << 1
    SYMBOLS = 1 << 2
    REPEATED_LINES = 1 << 3
    WORD_LENGTH = 1 << 4
    FEW_LETTERS = 1 << 5
    CAPITALS = 1 << 6
    EXCLAMATIONS = 1 << 7
    SMALL_VOCABULARY = 1 << 8
    BLOCKED_WORDS = 1 << 9


FAILURE_CONDITIONS = {
    Rule.TOO_SHORT: "n_words < 20",
    Rule.REPEATED_PASSAGES: "100 * n_repeat_words > 30 * n_words",
    Rule.SYMBOLS: "100 * n_symbols > 25 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 30 * n_lines",
    Rule.WORD_LENGTH: "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    Rule.FEW_LETTERS: "100 * n_letters < 60 * word_chars",
    Rule.CAPITALS: "100 * n_capitals > 50 * n_letters",
    Rule.EXCLAMATIONS: "100 * n_exclamations > 25 * n_words",
    Rule.SMALL_VOCABULARY: "n_distinct_words * n_distinct_words < 4 * n_words",
    Rule.BLOCKED_WORDS: "n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words",
}

BASE_RULES = Rule.TOO_SHORT | Rule.REPEATED_PASSAGES


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` ones."""

    version: str
    fatal: Rule
    minor: Rule = Rule(0)
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        minor_failure_count = F.bit_count(failures.bitwiseAND(self.minor.value))
        return (failures.bitwiseAND(self.fatal.value) == 0) & (
            minor_failure_count <= self.tolerated
        )


BASE = Policy("base-1", BASE_RULES)
STANDARD = Policy(
    "standard-1",
    fatal=BASE_RULES
    | Rule.SYMBOLS
    | Rule.FEW_LETTERS
    | Rule.CAPITALS
    | Rule.BLOCKED_WORDS,
    minor=Rule.REPEATED_LINES
    | Rule.WORD_LENGTH
    | Rule.EXCLAMATIONS
    | Rule.SMALL_VOCABULARY,
)
STRICT = Policy("strict-1", STANDARD.fatal | STANDARD.minor)


def evaluate_rules(
    documents: DataFrame, blocked_words: Sequence[str] = DEFAULT_BLOCKED_WORDS
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and ``failures``, a bitmask of the rules that the text fails.

    Words are split on ASCII whitespace. Blank lines are ignored, and ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts words in any 8-word window that occurs more than
    once in the text. Symbols are ``#*$%&|<>``. Blocked words match regardless of case and surrounding
    punctuation.

    A null or empty text scores 0 on every metric and fails ``TOO_SHORT``; long texts are not truncated.
    Rows are evaluated independently, so ids and duplicates have no effect. Empty input returns no rows.
    Other columns are preserved unless an output column has the same name.
    """
    metrics = _compute_metrics(
        F.coalesce(F.col("row.text"), F.lit("")),
        [word.lower() for word in blocked_words],
    )
    # The generator blocks predicate pushdown, so downstream filters cannot cause the metrics to be recomputed.
    with_metrics = nest_columns(documents).select("row", F.inline(F.array(metrics)))
    failures = " | ".join(
        f"if({condition}, {rule.value}L, 0L)"
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return unnest_columns(
        with_metrics, **{name: name for name in METRIC_COLUMNS}, failures=failures
    )


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version and a ``kept`` flag marking the documents that pass it."""
    return rule_results.withColumns(
        {"policy": F.lit(policy.version), "kept": policy.keeps(F.col("failures"))}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = (BASE, STANDARD, STRICT)
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. Empty input returns no rows.

    ``failing`` counts the documents that fail the rule, and ``implied`` is a bitmask of the other rules
    they all fail. ``kept`` counts the documents that pass the policy. ``rescued`` and ``rescued_words``
    count the additional documents and words that would be kept without the rule.
    """
    failures = F.col("failures")
    ablations = [
        F.struct(
            *named_columns(
                policy=F.lit(policy.version),
                rule=F.lit(rule.name.lower()),
                fails=failures.bitwiseAND(rule.value) != 0,
                others=failures.bitwiseAND(~rule.value),
                kept=policy.keeps(failures),
                kept_without=policy.keeps(failures.bitwiseAND(~rule.value)),
            )
        )
        for policy in policies
        for rule in Rule
    ]
    mask_counts = rule_results.groupBy("failures").agg(
        *named_columns(documents="count(*)", words="sum(n_words)")
    )
    aggregates = named_columns(
        failing="sum(if(fails, documents, 0))",
        implied="bit_and(others) FILTER (WHERE fails)",
        kept="sum(if(kept, documents, 0))",
        rescued="sum(if(kept_without AND NOT kept, documents, 0))",
        rescued_words="sum(if(kept_without AND NOT kept, words, 0))",
    )
    return (
        mask_counts.select("documents", "words", F.inline(F.array(ablations)))
        .groupBy("policy", "rule")
        .agg(*aggregates)
    )


def _compute_metrics(text: Column, blocked_words: list[str]) -> Column:
    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        non_lowercase = parts["marks"]
        word_chars = F.length(F.array_join(words, ""))
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_blocked_words": _count_blocked_words(text, blocked_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_letters": word_chars
            - F.regexp_count(non_lowercase, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(non_lowercase, F.lit(r"\p{Lu}")),
            "n_symbols": F.regexp_count(non_lowercase, F.lit(r"[#*$%&|<>]")),
            "n_exclamations": F.regexp_count(non_lowercase, F.lit("!")),
        }
        return F.struct(
            *(metrics[name].cast("bigint").alias(name) for name in METRIC_COLUMNS)
        )

    # ``marks`` holds the few characters left after removing lowercase letters and whitespace.
    parts = named_columns(
        words=F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        marks=F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""),
    )
    return let(F.struct(*parts), build_metrics)


def _count_blocked_words(text: Column, blocked_words: list[str]) -> Column:
    return F.size(
        F.filter(tokenize_words(text), lambda token: token.isin(blocked_words))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no duplicate window hashes and skip the word comparison."""

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(_find_repeated_windows(words, hashes), _count_covered_words)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW_WORDS,
        let(_hash_windows(words), count_from_hashes),
    ).otherwise(0)


def _hash_windows(words: Column, width: int = REPEAT_WINDOW_WORDS) -> Column:
    """Hash each sliding window by combining the hashes of its halves, so each word is hashed only once."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        first, second = (
            F.slice(half_hashes, start, F.size(half_hashes) - step)
            for start in (1, 1 + step)
        )
        return F.zip_with(
            first, second, lambda left, right: left.bitwiseXOR(F.shiftleft(right, step))
        )

    return let(_hash_windows(words, width - step), combine_halves)


def _find_repeated_windows(words: Column, hashes: Column) -> Column:
    """Return the ascending start offsets of repeated windows. Sorting makes duplicate windows adjacent."""

    def build_window(window_hash: Column, start: Column) -> Column:
        content = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW_WORDS), " ")
        return F.struct(*named_columns(hash=window_hash, content=content, start=start))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["content"].isin(
                F.get(windows, i - 1)["content"], F.get(windows, i + 1)["content"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    return let(F.sort_array(F.transform(hashes, build_window)), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(
            start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda total, increment: total + increment)

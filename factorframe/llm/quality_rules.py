"""Heuristic quality rules: a table of thresholds compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.expressions import bind_once, to_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^[\x20\x09]*[-*•‣◦]\x20"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)[\x20\x09-\x0D]*+\z"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the be to of and that have with is in it for a was
    der die das und ist zu den mit von nicht ein eine für auf des sich
    le la les de et un une du que est pour dans en
    el los las y del se por con para una
    """.split())
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class QualityRule(NamedTuple):
    """Inclusive bounds on the ``count`` metric, or on the ratio ``count / per`` if ``per`` is set."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# Adapted from Rae et al. (arXiv 2112.11446, appendix A), with stop words measured as a fraction of all words.
RULES = (
    QualityRule("length", "n_words", at_least=MIN_WORDS, at_most=100_000),
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.size(words) - 2
    trigrams = F.transform(
        F.sequence(F.lit(0), n_trigrams - 1), lambda index: _trigram_at(words, index)
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram["text"] == F.get(sorted_trigrams, index - 1)["text"]) | (
                trigram["text"] == F.get(sorted_trigrams, index + 1)["text"]
            )

        return F.filter(sorted_trigrams, is_duplicate)["at"]

    starts = bind_once(F.sort_array(trigrams), find_duplicate_starts)
    covered_indices = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(n_trigrams > 1, F.size(F.array_distinct(covered_indices))).otherwise(
        0
    )


def _trigram_at(words: Column, index: Column) -> Column:
    return F.struct(
        F.concat_ws(" ", words[index], words[index + 1], words[index + 2]).alias(
            "text"
        ),
        index.alias("at"),
    )


def text_counts(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of counts for rules to use. Words are split on ASCII whitespace; blank lines are ignored."""

    def build_counts(valid_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(valid_text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def tokenize_and_count(valid_text: Column) -> Column:
        all_words = F.regexp_extract_all(valid_text, F.lit(WORD_PATTERN), 0)
        nonblank_lines = F.filter(
            F.split(valid_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return bind_once(
            all_words,
            lambda words: bind_once(
                nonblank_lines, lambda lines: build_counts(valid_text, words, lines)
            ),
        )

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    return bind_once(to_valid_utf8(text), tokenize_and_count)


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    """Check for a rule violation. A missing bound or zero denominator compares as null, which counts as passing."""
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def evaluate_quality_rules(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return ``text_counts`` plus three result fields, as a single expression that can be used in a filter.

    ``base_failed`` flags a text with fewer than 50 words, or with more than half its words in repeated trigrams.
    ``failed_rules`` is a comma-separated list of violated rules, and ``kept`` is true if the text passes the base check
    and every rule. A null or empty text has counts of 0 and is rejected.
    """

    def apply_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        failed_rules = F.concat_ws(
            ",", *(F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        result = counts.withField("base_failed", base_failed).withField(
            "failed_rules", failed_rules
        )
        return result.withField("kept", ~base_failed & (failed_rules == ""))

    return bind_once(text_counts(text, stop_words), apply_rules)


def check_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the ``evaluate_quality_rules`` fields for every row, including duplicates and null ids.

    Texts are never truncated, and bounds are inclusive.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    result = evaluate_quality_rules("text", rules, stop_words)
    return documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )

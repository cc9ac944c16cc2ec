"""Rule-based quality filtering: a table of thresholds, compiled into one projection.

The rules follow the web-text heuristics of Rae et al. (2021). Everything is a built-in expression
over a document's own text, so the filter needs neither a shuffle nor a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemarisk.llm.columns import WORD, let, ngrams, or_empty, split_words

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at this are from or have",
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "de la que el en y a los se del las un por con no una su para es al",
)


@dataclass(frozen=True)
class QualityRule:
    """Thresholds on a `text_counts` metric, or on its ratio to the metric named by `per`.

    Bounds are inclusive. The rule is skipped for texts with fewer than `from_words` words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        out_of_bounds = (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))
        return F.coalesce(out_of_bounds, F.lit(False)) & (
            counts["n_words"] >= self.from_words
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.2),
    QualityRule("few_letter_words", "n_letter_words", "n_words", at_least=0.7),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", "n_words", at_least=0.02, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def _find_repeated_windows(windows: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_windows, i - 1)
            after = F.get(sorted_windows, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    return F.sort_array(let(F.sort_array(indexed), get_duplicate_starts))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), width)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    def count_from_windows(windows: Column) -> Column:
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(_find_repeated_windows(windows), count_covered_words)
        )

    width = F.lit(REPEAT_WINDOW)
    return let(
        ngrams(tokens, REPEAT_WINDOW, partial(F.concat_ws, " ")), count_from_windows
    )


def text_counts(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the metrics that rules can reference; all are 0 for null or blank text.

    Lines are split on line feeds and must contain a word. `n_dup_lines` counts duplicates of an
    earlier line. Stop words match in lowercase or capitalized form.
    """
    text = or_empty(text)
    stop_set = {
        form
        for word in " ".join(stop_words).split()
        for form in (word, word.capitalize())
    }

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_counts(tokens: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_letter_words": F.size(
                F.filter(tokens, lambda word: word.rlike(r"\p{L}"))
            ),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(sorted(stop_set)))
            ),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦▪]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda tokens: let(lines, lambda lines_col: compute_counts(tokens, lines_col)),
    )


def assess_quality(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of a text's `counts` and the names of its `broken_rules`, in rule order.

    Null or blank text has no words, so it fails `too_short`; a ratio with a zero denominator never
    fails a rule. Runs in O(n log n) of the text length. For other languages, pass `stop_words`.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        )
        violations = F.array_compact(rule_names.cast("array<string>"))
        return F.struct(counts.alias("counts"), violations.alias("broken_rules"))

    return let(text_counts(text, stop_words), evaluate_rules)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows whose `text` passes every rule, with all columns unchanged.

    Rows are evaluated independently: duplicates get the same result, and other columns have no
    effect. Empty input gives an empty result.
    """
    return docs.where(
        F.size(assess_quality("text", rules, stop_words)["broken_rules"]) == 0
    )

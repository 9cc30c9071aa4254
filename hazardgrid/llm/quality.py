"""Quality filtering with interpretable rules learned from labelled documents.

The statistics and rules are row-level built-in expressions, so evaluating a corpus takes one scan
and no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.joins import broadcast_if_small
from hazardgrid.llm import columns
from hazardgrid.llm.columns import let, null_to_empty, with_struct_fields
from hazardgrid.llm.decision_lists import Rule, first_match, learn_rules

MAX_EXAMPLES = 10_000

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# Ratio features that rules can use in addition to ``n_words``, as (numerator, denominator).
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts and ratios over the full text; all are 0 for null or empty text.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: symbols, uppercase letters and digits in words.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    """
    text = null_to_empty(text)

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": F.size(parts.lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def add_ratios(counts: Column) -> Column:
        statistics = counts
        for name, (numerator, denominator) in _RATIOS.items():
            ratio = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            statistics = statistics.withField(name, ratio)
        return statistics

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN))
    parts = F.struct(columns.words(text).alias("words"), lines.alias("lines"))
    return let(let(parts, compute_counts), add_ratios)


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> list[Rule]:
    """Learn an ordered list of rules that flag low-quality documents (``label`` is 0).

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled
    by key hash. Rows with a null label or key are ignored, and a document with multiple labels is
    low quality if any of them is 0. Examples are deduplicated. Returns no rules unless both classes
    are present.
    """
    sampled_labels = (
        labels.select(
            F.col(key).alias("key"), (F.col(label).cast("int") == 0).alias("is_bad")
        )
        .dropna()
        .groupBy("key")
        .agg(F.max("is_bad").alias("is_bad"))
        .orderBy(F.xxhash64("key"))
        .limit(max_examples)
    )
    rows = (
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(broadcast_if_small(sampled_labels, max_examples), "key")
        .select("key", "is_bad", text_statistics("text").alias("statistics"))
        .distinct()
        .orderBy(F.xxhash64("key"), "statistics")
        .take(max_examples)
    )
    examples = np.array(
        [tuple(row.statistics[name] for name in FEATURES) for row in rows],
        [(name, float) for name in FEATURES],
    )
    return learn_rules(examples, np.array([row.is_bad for row in rows], bool))


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule],
    *,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``text_statistics`` and quality check results, replacing columns with the same names.

    ``base_failed`` flags texts that are too short or too repetitive regardless of the rules,
    including null and empty texts. ``failed_rule`` is the first matching rule, or null. ``kept`` is
    true if both checks pass. Rows are evaluated independently, so duplicates get the same result.
    """

    def add_check_results(statistics: Column) -> Column:
        is_repetitive = (
            100 * statistics.n_repeat_words > max_repeat_percent * statistics.n_words
        )
        base_failed = (statistics.n_words < min_words) | is_repetitive
        failed_rule = first_match(rules, statistics)
        return (
            statistics.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & failed_rule.isNull())
            .withField("failed_rule", failed_rule)
        )

    return with_struct_fields(documents, let(text_statistics(text), add_check_results))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (ngram.words == previous.words) | (ngram.words == following.words)

        starts = F.filter(sorted_ngrams, is_duplicate).start
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(F.sort_array(ngrams), count_covered)
    ).otherwise(0)

"""Decision lists of threshold rules, learned by sequential covering (Cohen, 1995).

Each rule is grown one condition at a time on two thirds of the examples, then pruned on the
remaining third. The examples it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2, sqrt
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Many conditions cover nearly the same examples, so their encoding cost is scaled by this factor.
_REDUNDANCY = 0.5


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a NumPy record array."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is valid SQL."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        """Evaluate the rule on a struct column or a NumPy record array."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a ``CASE`` expression returning the first matching rule's text, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(examples: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Learn rules that match the positives in ``examples``, a shuffled record array.

    Learning stops at the first rule whose error rate on the held-out examples exceeds 50%, or that
    takes more bits to encode than it saves on the labels (minimum description length).
    """
    rules = []
    while labels.any() and not labels.all():
        # Stratified split: hold out every third positive and every third negative for pruning.
        held_out = np.where(labels, labels.cumsum(), (~labels).cumsum()) % 3 == 0
        conditions = _grow_rule(examples[~held_out], labels[~held_out])
        if not conditions:
            break
        candidates = [
            _simplify_rule(conditions[: i + 1]) for i in range(len(conditions))
        ]
        rule = max(
            candidates,
            key=lambda candidate: _rule_score(
                labels[held_out & candidate.holds(examples)]
            ),
        )

        covered = rule.holds(examples)
        bits_saved = (
            _description_length(labels)
            - _description_length(labels[covered])
            - _description_length(labels[~covered])
        )
        num_possible_conditions = 2 * len(examples.dtype) * len(examples)
        rule_bits = _REDUNDANCY * len(rule.conditions) * log2(num_possible_conditions)
        if (
            _net_coverage(labels[held_out & covered]) < 0
            or _net_coverage(labels[covered]) <= 0
            or bits_saved <= rule_bits
        ):
            break
        rules.append(rule)
        examples, labels = examples[~covered], labels[~covered]
    return rules


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> list[Condition]:
    """Greedily add conditions until only positives are covered or no condition has any gain."""
    conditions = []
    while not labels.all() and (condition := _find_best_condition(examples, labels)):
        conditions.append(condition)
        covered = condition.holds(examples)
        examples = examples[covered]
        labels = labels[covered]
    return conditions


def _simplify_rule(conditions: Sequence[Condition]) -> Rule:
    """Build a rule, dropping conditions made redundant by later, stricter ones."""
    strictest = {
        (condition.statistic, condition.above): condition for condition in conditions
    }
    return Rule(tuple(strictest.values()))


def _find_best_condition(examples: np.ndarray, labels: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin."""
    best_condition, best_score = None, (0.0, np.inf)
    for statistic in examples.dtype.names:
        values, value_indices = np.unique(examples[statistic], return_inverse=True)
        if len(values) < 2:
            continue
        margins = np.diff(values) / examples[statistic].std()
        cumulative_counts = np.bincount(value_indices).cumsum()[:-1]
        cumulative_positives = np.bincount(value_indices, labels).cumsum()[:-1]
        for above, counts, positives in (
            (False, cumulative_counts, cumulative_positives),
            (
                True,
                len(examples) - cumulative_counts,
                labels.sum() - cumulative_positives,
            ),
        ):
            gains = (
                positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
            ).round(9)
            split_idx = np.lexsort((margins, gains))[-1]
            if (gains[split_idx], margins[split_idx]) > best_score:
                best_score = gains[split_idx], margins[split_idx]
                best_condition = Condition(
                    statistic,
                    above,
                    _round_between(*values[split_idx : split_idx + 2].tolist()),
                )
    return best_condition


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    for digits in range(1, 16):
        rounded = float(f"{midpoint:.{digits}g}")
        if rounded < high and abs(rounded - midpoint) < (high - low) / 4:
            return rounded
    return low


def _net_coverage(labels: np.ndarray) -> int:
    """Return the number of positives minus the number of negatives among the covered examples."""
    return 2 * labels.sum() - len(labels)


def _rule_score(labels: np.ndarray) -> float:
    """Return net coverage per example minus two standard errors, so broader rules win near ties."""
    return _net_coverage(labels) / (len(labels) + 2) - 2 / sqrt(len(labels) + 2)


def _description_length(labels: np.ndarray) -> float:
    """Return the optimal code length of the labels in bits, given only the class counts."""
    class_counts = np.bincount(labels)
    return sum(count * log2(len(labels) / count) for count in class_counts if count)

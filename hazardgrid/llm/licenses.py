"""Finding license notices and license texts, by the Dice coefficient of word bigrams.

Texts are read in lower case and without punctuation, and cut into sentences and lines. Any run of
those is compared with the templates. So is any run of words that begins or ends within a sentence,
if it holds the template's last bigram: a notice names its license there, and without the name
"this work is licensed under" would match whatever followed it.

Sets of sizes ``a`` and ``b`` cannot reach a coefficient above ``2 * min(a, b) / (a + b)``, so a run
stops growing once its distinct bigrams outgrow all templates. Words that add no new bigram change
no coefficient, and are stepped over however many they are.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.llm.batches import map_texts
from hazardgrid.llm.license_templates import LicenseTemplate, standard_templates

_SENTENCE_END = r"[.!?]\s|\n"
_PUNCTUATION = r"[^\p{L}\p{N} ]+"

# Other spellings of words in licenses.
_SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense"}

_MATCH_TYPE = pa.struct(
    {"license": pa.string(), "dice": pa.float64(), "sentence": pa.int64()}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    text: str = "text",
    min_dice: float = 0.85,
) -> DataFrame:
    """Add the licenses that each whole text declares, replacing columns of the same names.

    ``license_matches`` lists passages that do not overlap, each with its ``license``, its ``dice``
    coefficient and the number of its first ``sentence``. The match that clears ``min_dice`` by the
    most bigrams comes first, and gives ``license`` and ``license_dice``; ties go to the earlier
    passage, then to the license by code point. A matching license that adds a clause to another, as
    BSD-3-Clause does to BSD-2-Clause, takes its place if most of that clause is there.

    A text without a match, such as a null or empty one, has an empty list and nulls. Each row is
    scanned alone, so repeated rows agree.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie in (0, 1]")
    known = standard_templates() if templates is None else list(templates)
    returns = "array<struct<license string, dice double, sentence long>>"
    best = F.get("license_matches", 0)
    return documents.withColumn(
        "license_matches",
        map_texts(lambda: _LicenseScanner(known, min_dice), text, returns),
    ).withColumns({"license": best.license, "license_dice": best.dice})


class _Match(NamedTuple):
    """Matches that begin at the same word sort from the best to the worst."""

    shortfall: float
    license: str
    words: int
    dice: float


class _LicenseScanner:
    """Scans slices of texts within one task."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        words, owners = _normalize_words(
            pa.array([each.text for each in templates], pa.string())
        )
        self._vocabulary = words.dictionary.unique()
        bigrams = self._bigrams(words)
        within = owners[1:] == owners[:-1]
        self._known, rows = np.unique(bigrams[within], return_inverse=True)
        owners = owners[1:][within]
        # The last row, -1, stands for the bigrams that no template holds.
        self._holds = np.zeros((len(self._known) + 1, len(templates)), bool)
        self._holds[rows, owners] = True
        is_last = np.diff(owners, append=-1) != 0
        self._ends_with = np.zeros_like(self._holds)
        self._ends_with[rows[is_last], owners[is_last]] = True
        self._sizes = self._holds.sum(axis=0)
        self._min_dice = min_dice
        self._licenses = [each.license for each in templates]

        # How many template bigrams a run of 1, 2, ... bigrams needs. The last size is too large.
        least_ratio = min_dice / (2 - min_dice) * (1 - 1e-9)
        sizes = np.arange(1, int(self._sizes.max(initial=0) / least_ratio) + 2)
        self._needed = sizes.clip(min=min(self._sizes, default=0)) * least_ratio
        self._matches = lru_cache(4_096)(self._compare)

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = pc.split_pattern_regex(texts, _SENTENCE_END)
        firsts = sentences.offsets.to_numpy()
        words, sentence_of = _normalize_words(sentences.flatten())
        bigrams = self._bigrams(words)
        rows = pc.index_in(bigrams, pa.array(self._known)).fill_null(-1).to_numpy()

        found = []
        for first, (start, end) in zip(
            firsts, pairwise(sentence_of.searchsorted(firsts))
        ):
            own = slice(start, max(start, end - 1))
            numbers = sentence_of[start:end] - first
            matches = dict(self._scan(bigrams[own], rows[own], numbers))
            found.append(_remove_overlaps(matches, numbers))
        return pa.array(found, pa.list_(_MATCH_TYPE))

    def _scan(
        self, bigrams: np.ndarray, rows: np.ndarray, sentence_of: np.ndarray
    ) -> Iterator[tuple[int, list[_Match]]]:
        """The words of one text at which matches begin, each with its matches."""
        is_known = rows >= 0
        known = np.flatnonzero(is_known)
        if len(known) < self._needed[0]:
            return
        starts = np.union1d(known, sentence_of.searchsorted(sentence_of[known]))
        # One more sentence stands both before the first word and after the last.
        sentence_of = np.append(sentence_of, -1)
        for start, fresh in _first_occurrences(bigrams, starts, len(self._needed)):
            possible = np.flatnonzero(
                is_known[fresh].cumsum() >= self._needed[: len(fresh)]
            )
            if not len(possible):
                continue
            # A run can be whole sentences if one ends before the next new bigram does.
            is_whole = (
                sentence_of[fresh + 1] != sentence_of[np.append(fresh[1:] + 1, -1)]
            )
            is_whole &= sentence_of[start - 1] != sentence_of[start]
            runs = np.array([rows[fresh], fresh + 2 - start, is_whole], np.int64)
            if matches := self._matches(runs[:, : possible[-1] + 1].tobytes()):
                yield start, matches

    def _compare(self, runs: bytes) -> list[_Match]:
        """The matches among runs that each add one bigram, from the best to ever shorter ones."""
        rows, words, is_whole = np.frombuffer(runs, np.int64).reshape(3, -1)
        shared = self._holds[rows].cumsum(axis=0)
        totals = np.arange(1, len(rows) + 1)[:, None] + self._sizes
        dice = 2 * shared / totals
        is_named = np.logical_or.accumulate(self._ends_with[rows])
        is_match = (dice >= self._min_dice) & (is_named | (is_whole[:, None] > 0))
        run, template = np.nonzero(is_match)
        shortfalls = self._min_dice * totals[is_match] - 2 * shared[is_match]
        licenses = [self._licenses[number] for number in template]
        fields = (
            shortfalls.tolist(),
            licenses,
            words[run].tolist(),
            dice[is_match].tolist(),
        )
        ranked = sorted(zip(map(_Match, *fields), run, template))
        if not ranked:
            return []
        best, _, base = ranked[0]
        matches = [best]
        for match, _, _ in ranked:
            if match.words < matches[-1].words:
                matches.append(match)

        # A license that adds a clause to the best one goes first if most of that clause is there.
        is_fuller = 2 * (shared - shared[:, [base]]) > self._sizes - self._sizes[base]
        is_fuller &= self._holds[self._holds[:, base]].all(axis=0)
        for match, at, number in ranked:
            if is_fuller[at, number] and match.license != best.license:
                return [match._replace(shortfall=best.shortfall), *matches]
        return matches

    def _bigrams(self, words: pa.DictionaryArray) -> np.ndarray:
        """A number for each two neighbouring words, the same in every slice for template words."""
        numbered = pa.concat_arrays(
            [self._vocabulary, words.dictionary]
        ).dictionary_encode()
        numbers = (
            numbered.indices[len(self._vocabulary) :].take(words.indices).to_numpy()
        )
        return numbers[:-1].astype(np.int64) << 32 | numbers[1:]


def _normalize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The normalised words of all texts end to end, and which text each belongs to."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
    parts = pc.ascii_split_whitespace(spaced)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    spellings = words.dictionary
    for other, usual in _SPELLINGS.items():
        spellings = pc.if_else(pc.equal(spellings, other), usual, spellings)
    owners = parts.value_parent_indices().filter(is_word).to_numpy()
    return pa.DictionaryArray.from_arrays(words.indices, spellings), owners


def _first_occurrences(
    values: np.ndarray, starts: np.ndarray, count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each start, from last to first, where the next ``count`` distinct values first occur."""
    order = values.argsort(kind="stable")
    previous = np.full(len(values), -1)
    previous[order[1:]] = np.where(np.diff(values[order]) == 0, order[:-1], -1)
    fresh = np.zeros(0, np.int64)
    for end, start in pairwise([len(values), *starts[::-1].tolist()]):
        fresh = np.concatenate([np.arange(start, end), fresh])
        fresh = fresh[previous[fresh] < start][:count]
        yield start, fresh


def _remove_overlaps(
    matches: dict[int, list[_Match]], sentence_of: np.ndarray
) -> list[tuple]:
    chosen = []
    taken = np.zeros(len(sentence_of), bool)
    queue = sorted((own[0].shortfall, start, 0) for start, own in matches.items())
    while queue:
        _, start, rank = heappop(queue)
        match, *shorter = matches[start][rank : rank + 2]
        if not taken[start : start + match.words].any():
            taken[start : start + match.words] = True
            chosen.append((match.license, match.dice, sentence_of[start]))
        elif shorter and not taken[start]:
            heappush(queue, (shorter[0].shortfall, start, rank + 1))
    return chosen

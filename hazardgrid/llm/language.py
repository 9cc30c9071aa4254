"""Language identification using one character n-gram model per language.

Each text is assigned the language whose model has the lowest cross-entropy on it. The prediction is
rejected if its confidence is low, or if the cross-entropy is far above that of held-out texts.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.joins import materialize_lookup, spread
from hazardgrid.llm.batches import (
    map_texts,
    sanitize_text,
    iter_slices,
    to_object_array,
)
from hazardgrid.llm.columns import with_struct_fields
from hazardgrid.llm.kneser_ney import (
    CharacterModel,
    fit_character_model,
    iter_char_ngrams,
)
from hazardgrid.runtime import materialize

UNDETERMINED = "und"

# Every fifth example of each language is held out from training and used for calibration.
_CALIBRATE_EVERY = 5

# Languages with fewer held-out examples than this are also calibrated on leave-one-out scores.
_MIN_CALIBRATION_SAMPLES = 10

# Lower bounds on the threshold (in spreads) and the spread, in case held-out scores barely vary.
_MIN_REJECTION_THRESHOLD = 8.0
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class Calibration:
    """A language's median cross-entropy (``usual``) and its outlier thresholds.

    The spread around the median is modelled as ``steady + fading / sqrt(length)``. An outlier
    exceeds the median by more than both ``limit`` spreads and ``leeway`` bits per character.
    """

    usual: float = 0.0
    steady: float = 0.0
    fading: float = 0.0
    limit: float = inf
    leeway: float = 0.0

    def is_misfit(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the texts whose cross-entropy is too high for this language."""
        exceeds_limit = self.excess(entropies, lengths) > self.limit
        return exceeds_limit & (entropies > self.usual + self.leeway)

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each cross-entropy's deviation from the median, divided by the spread."""
        spreads = np.maximum(self.steady + self.fading / np.sqrt(lengths), _MIN_SPREAD)
        return (entropies - self.usual) / spreads


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and calibrations, with a softmax ``temperature`` to calibrate scores."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    calibrations: list[Calibration]
    temperature: float


def train_identifier(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    examples_per_language: int = 1_000,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
    quoted_fraction: float = 0.2,
) -> LanguageIdentifier:
    """Train a language identifier on the rows with a non-null ``lang`` and at least one letter.

    Each language is trained on at most ``examples_per_language`` distinct full texts, sampled by
    hash. N-grams are counted in Spark, and the ``max_ngrams`` most frequent across all models are
    kept. At most a fraction ``false_rejection_rate`` of the held-out texts exceeds the rejection
    threshold. Calibration also tolerates the extra cross-entropy from ``quoted_fraction`` of a text
    being in another known language. If no rows qualify, the identifier has no languages.

    A language with fewer than 50 texts has too small a held-out set, so its training texts are also
    scored by leave-one-out cross-validation, with a single text split into ten folds. A language
    has no threshold only if that also yields no scores, as with a single labelled letter.
    """
    examples = _sample_examples(documents, key, text, lang, examples_per_language)
    is_held_out = F.col("rank") % _CALIBRATE_EVERY == 0
    counts = (
        _count_ngrams(examples.filter(~is_held_out), order)
        .orderBy(F.desc("count"), "lang", "gram")
        .limit(max_ngrams)
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        models.append(
            _model(
                to_object_array(lang_counts["gram"]),
                lang_counts["count"].to_numpy(),
                order,
            )
        )
    if not languages:
        return LanguageIdentifier([], [], order, [], 1.0)

    held_out = examples.filter(is_held_out & F.col("lang").isin(languages))
    rows = sorted(
        held_out.select("lang", _cross_entropy_column("text", models, order)).collect()
    )
    labels, lengths, entropies = _to_arrays(rows, languages)
    calibrations = [
        _calibrate(
            model_entropies,
            lengths,
            labels == idx,
            false_rejection_rate,
            quoted_fraction,
        )
        for idx, model_entropies in enumerate(entropies)
    ]
    temperature = _fit_temperature(entropies, lengths, labels)

    n_held_out = Counter(language for language, _ in rows)
    if rare_langs := [
        language
        for language in languages
        if n_held_out[language] < _MIN_CALIBRATION_SAMPLES
    ]:
        train_examples = examples.filter(~is_held_out & F.col("lang").isin(rare_langs))
        rare_counts = counts.filter(pc.field("lang").isin(rare_langs))
        rows += sorted(
            _leave_one_out_entropies(
                train_examples, rare_counts, languages, models, order
            ).collect()
        )
        labels, lengths, entropies = _to_arrays(rows, languages)
        for idx in map(languages.index, rare_langs):
            calibrations[idx] = _calibrate(
                entropies[idx],
                lengths,
                labels == idx,
                false_rejection_rate,
                quoted_fraction,
            )
    return LanguageIdentifier(languages, models, order, calibrations, temperature)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, *, text: str = "text"
) -> DataFrame:
    """Add a language prediction for each row's full text, replacing columns of the same names.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per character, with
    ties broken by code point order. ``score`` is its probability among the known languages.
    ``rejected`` is true if the score is below 0.5 or the text is an outlier for that language.

    A text that is null or has no letters is rejected as ``und``, with a score of 0 and a null
    cross-entropy. The same applies to every text if the identifier has no languages. Predictions
    depend only on the text, so duplicates get identical results.
    """
    lang_codes = np.array([*identifier.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        lengths, entropies = _cross_entropies(
            texts, identifier.models, identifier.order
        )
        best_idx = np.full(len(texts), -1)
        rejected = np.ones(len(texts), bool)
        score = np.zeros(len(texts))
        min_entropy = entropies.min(axis=0, initial=inf)
        if identifier.models:
            best_idx = np.where(lengths > 0, entropies.argmin(axis=0), -1)
            posteriors = _posteriors(entropies, lengths, identifier.temperature)
            score = np.where(lengths > 0, posteriors.max(axis=0), 0.0)
        for idx, calibration in enumerate(identifier.calibrations):
            mask = best_idx == idx
            rejected[mask] = calibration.is_misfit(min_entropy[mask], lengths[mask]) | (
                score[mask] < 0.5
            )
        return pa.StructArray.from_arrays(
            [
                lang_codes[best_idx].tolist(),
                score,
                pa.array(min_entropy, mask=best_idx < 0),
                rejected,
            ],
            ["lang_pred", "score", "cross_entropy", "rejected"],
        )

    return_type = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return with_struct_fields(documents, map_texts(lambda: predict, text, return_type))


def _sample_examples(
    documents: DataFrame, key: str, text: str, lang: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, each with a pseudorandom ``rank``.

    Each language is first downsampled to about twice that many rows to avoid hot keys.
    """
    labelled = documents.select(
        F.col(key).alias("key"),
        F.col(lang).cast("string").alias("lang"),
        F.col(text).alias("text"),
    ).filter("lang IS NOT NULL")
    row_counts = materialize_lookup(labelled.groupBy("lang").count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    sampled = materialize(
        labelled.join(row_counts, "lang")
        .filter(F.pmod(F.xxhash64("key", "text"), "count") < 2 * limit)
        .filter(F.col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            F.xxhash64("text").alias("digest"),
            sanitize_text("text").alias("text"),
        )
        .transform(spread, "digest")
        .dropDuplicates(["lang", "digest"])
    )
    ranks = sampled.select("lang", "digest", rank.alias("rank")).filter(
        F.col("rank") <= limit
    )
    return sampled.join(materialize_lookup(ranks), ["lang", "digest"])


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, returning ``lang``, ``gram`` and ``count`` columns."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngram_strings, counts in _iter_ngram_counts(texts, order):
                    columns = [
                        pa.repeat(language, len(ngram_strings)),
                        ngram_strings,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    return (
        examples.select("lang", "text")
        .mapInArrow(count_partition, "lang string, gram string, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _iter_ngram_counts(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield the distinct n-grams and their counts for each bounded-size block of text."""
    for text_slice in iter_slices(texts):
        for ngrams, ngram_indices, _ in iter_char_ngrams(text_slice, order):
            ngram_strings = (
                np.ascontiguousarray(ngrams.T).view(f"U{order}").ravel().tolist()
            )
            yield ngram_strings, np.bincount(ngram_indices)


def _model(
    ngram_strings: Sequence[str], counts: Sequence[int], order: int
) -> CharacterModel:
    ngrams = np.array(ngram_strings, f"U{order}").view(np.uint32).reshape(-1, order).T
    return fit_character_model(ngrams, np.asarray(counts))


def _cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's scored character count and its bits per character under each model."""
    lengths = np.zeros(len(texts))
    bits = np.zeros((len(models), len(texts)))
    for ngrams, ngram_indices, text_indices in iter_char_ngrams(texts, order):
        lengths += np.bincount(text_indices, minlength=len(texts))
        for model_bits, model in zip(bits, models):
            # Fixed-point values sum exactly, so results do not depend on block boundaries.
            surprisals = np.rint(-np.log2(model.probabilities(ngrams)) * 2**16)
            model_bits += np.bincount(
                text_indices, surprisals.take(ngram_indices), len(texts)
            )
    return lengths, bits / 2**16 / lengths.clip(min=1)


def _cross_entropy_column(
    text: str, models: Sequence[CharacterModel], order: int
) -> Column:
    """Build an array column of each text's length followed by its cross-entropy per model."""

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(np.vstack(_cross_entropies(texts, models, order)).T.tolist())

    return map_texts(lambda: score_texts, text, "array<double>")


def _leave_one_out_entropies(
    train_examples: DataFrame,
    counts: pa.Table,
    languages: list[str],
    models: Sequence[CharacterModel],
    order: int,
) -> DataFrame:
    """Score each training text with its n-grams removed from its language's ``counts``.

    Returns ``lang`` and ``costs``, an array in the format of ``_cross_entropy_column``. If a
    language has very few texts, they are split into chunks to get enough scores for a spread.
    """

    def cross_validate(examples: pa.Table) -> pa.Table:
        language = examples["lang"][0].as_py()
        texts = to_object_array(examples["text"])
        lang_counts = counts.filter(pc.field("lang") == language)
        total_counts = dict(
            zip(to_object_array(lang_counts["gram"]), lang_counts["count"].to_pylist())
        )
        n_chunks = ceil(_MIN_CALIBRATION_SAMPLES / len(texts))
        folds = [
            [
                text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
                for i in range(n_chunks)
            ]
            for text in texts
        ]
        if len(folds) == 1:
            folds = [[chunk] for chunk in folds[0]]
        scores, fold_models = [], list(models)
        for fold in map(pa.array, folds):
            train_counts = Counter(total_counts)
            for ngram_strings, fold_counts in _iter_ngram_counts(fold, order):
                train_counts -= dict(zip(ngram_strings, fold_counts.tolist()))
            if train_counts:
                fold_models[languages.index(language)] = _model(
                    list(train_counts), list(train_counts.values()), order
                )
                fold_scores = np.vstack(_cross_entropies(fold, fold_models, order)).T
                scores += fold_scores[fold_scores[:, 0] > 0].tolist()
        scores = pa.array(scores, pa.list_(pa.float64()))
        return pa.table({"lang": pa.repeat(language, len(scores)), "costs": scores})

    by_language = train_examples.select("lang", "text").groupBy("lang")
    return by_language.applyInArrow(cross_validate, "lang string, costs array<double>")


def _to_arrays(rows: Sequence[tuple], languages: list[str]) -> tuple[np.ndarray, ...]:
    """Convert ``(language, [length, *entropies])`` rows to label, length and entropy arrays."""
    labels = np.array([languages.index(language) for language, _ in rows], int)
    scores = np.array([values for _, values in rows]).reshape(-1, len(languages) + 1).T
    return labels, scores[0].clip(min=1), scores[1:]


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    odds = np.exp2((entropies.min(axis=0) - entropies) * lengths / temperature)
    return odds / odds.sum(axis=0)


def _fit_temperature(
    entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> float:
    """Grid-search temperatures from 1 to 64 to minimise the squared error of the posteriors."""
    one_hot = np.arange(len(entropies))[:, None] == labels

    def squared_error(temperature: float) -> float:
        return np.square(_posteriors(entropies, lengths, temperature) - one_hot).sum()

    return float(min(np.geomspace(1, 64, 13), key=squared_error))


def _calibrate(
    entropies: np.ndarray,
    lengths: np.ndarray,
    is_target: np.ndarray,
    false_rejection_rate: float,
    quoted_fraction: float,
) -> Calibration:
    """Fit a robust spread to the target language's texts and set the threshold at a quantile."""
    entropies, lengths, other_entropies = (
        entropies[is_target],
        lengths[is_target],
        entropies[~is_target],
    )
    if not len(entropies):
        return Calibration()
    median = float(np.median(entropies))
    deviations = np.abs(entropies - median)
    deviations = deviations.clip(max=np.quantile(deviations, 0.9))
    features = np.column_stack([np.ones(len(lengths)), 1 / np.sqrt(lengths)])
    # Cap the coefficients: similar lengths make the features collinear, which can inflate either.
    max_coefs = (deviations[:, None] / features).max(axis=0)
    intercept, slope = (
        np.linalg.lstsq(features, deviations, rcond=None)[0].clip(0, max_coefs).tolist()
    )
    # Give short texts at least the spread that a length-only fit would predict.
    slope = max(slope, float(np.median(deviations * np.sqrt(lengths))))
    outlier_scores = np.sort(
        Calibration(median, intercept, slope).excess(entropies, lengths)
    )
    quantile = outlier_scores[
        ceil(len(outlier_scores) * (1 - false_rejection_rate)) - 1
    ]
    margin = (
        quoted_fraction * (float(np.median(other_entropies)) - median)
        if len(other_entropies)
        else 0.0
    )
    return Calibration(
        median, intercept, slope, max(float(quantile), _MIN_REJECTION_THRESHOLD), margin
    )

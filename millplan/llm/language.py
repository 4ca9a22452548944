"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the distinct character n-grams, of all lengths up to ``MAX_NGRAM_LENGTH``, that two texts
share, normalised so that self-similarity is 1. The Nystrom method approximates it with a few hundred
landmark texts, so a text is classified by the n-grams that it shares with each landmark.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from millplan.llm.frames import unique_column_name
from millplan.llm.tasks import sizes_to_offsets, cache_per_worker, slices, strings
from millplan.session import register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"
SAMPLE_SIZE = 20_000
NUM_LANDMARKS = 384
MAX_LANDMARK_BYTES = 16 << 20
RIDGE_PENALTY = 0.1
MIN_SCORE = 0.3

MAX_NGRAM_LENGTH = 4
# Constant output of an implicit "no language" class, included in the denominator when normalising scores.
NO_LANGUAGE_WEIGHT = 0.05
FIT_TASKS = 16

_SPACE = ord(" ")
_LETTER_CODEPOINT_LIMIT = 0x40000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# N-grams in more than this fraction of landmarks are counted by a dense matrix product, the rest by an inverted index.
_COMMON_NGRAM_SHARE = 1 / 32
# Maximum number of rows (common n-grams) in the dense matrix.
_MAX_COMMON_NGRAMS = 16_384
_BYTES_PER_NGRAM = 8


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest ridge regression classifier over languages."""

    languages: tuple[str, ...]
    landmarks: tuple[np.ndarray, ...]
    """The n-gram hashes of each landmark text."""
    weights: np.ndarray
    """Weight matrix with one row per landmark and one column per language."""


def fit_language_model(
    train_df: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
    landmark_bytes: int = MAX_LANDMARK_BYTES,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most ``sample_size`` distinct full texts, with an equal quota per language.

    Landmark n-grams are limited to ``landmark_bytes``, which is checked before they are collected. Texts with
    too many n-grams are skipped as landmarks but still used for training. Only if no text of a language fits
    that language's budget is an evenly spaced subsample of one text's n-grams used as its landmark.

    Rows with no label or no letters are ignored, and duplicate ``text`` values count once. If no valid rows
    remain, the model has no languages. The number of languages must not exceed ``landmarks``.
    """
    hashed = train_df.select("text", "lang", F.xxhash64("text").alias("draw"))
    valid_df = hashed.where(F.col("lang").isNotNull() & _has_letter())
    lang_stats = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"), F.min("draw"))
        .take(landmarks + 1)
    )
    if len(lang_stats) > min(
        landmarks, sample_size, landmark_bytes // _BYTES_PER_NGRAM
    ):
        raise ValueError(
            "Each language needs at least one landmark and one row of the sample."
        )
    languages = tuple(sorted(row["lang"] for row in lang_stats))
    if not languages:
        return LanguageModel((), (), np.zeros((0, 0)))

    sample = materialize(
        _stratified_sample(valid_df, lang_stats, sample_size // len(languages))
    )
    landmark_ngrams = _landmarks(
        sample,
        landmarks // len(languages),
        landmark_bytes // _BYTES_PER_NGRAM // len(languages),
    )

    moments = _compute_normal_equations(
        sample,
        cache_per_worker(train_df.sparkSession, SpectrumKernel, landmark_ngrams),
        languages,
    )
    gram = moments[:, : len(landmark_ngrams)]
    targets = moments[:, len(landmark_ngrams) :]
    eigenvalues, eigenvectors = np.linalg.eigh(
        SpectrumKernel(landmark_ngrams).among_landmarks()
    )
    is_nonzero = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    coefficients = np.linalg.solve(
        whitening.T @ gram @ whitening + ridge * np.eye(is_nonzero.sum()),
        whitening.T @ targets,
    )
    return LanguageModel(languages, landmark_ngrams, whitening @ coefficients)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` only.

    The score is the language's output divided by the sum of all positive outputs and ``NO_LANGUAGE_WEIGHT``.
    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. All rows, including duplicates, and all other columns are preserved.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(prediction_col, _predict_language(docs, model))
    return predicted.withColumns(
        {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: tuple[str, ...] = (),
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction_col = unique_column_name(docs, "prediction")
    is_accepted = F.col(prediction_col)["lang_pred"].isin(
        *(languages or model.languages)
    ) & (F.col(prediction_col)["score"] >= min_score)
    return (
        docs.withColumn(prediction_col, _predict_language(docs, model))
        .where(is_accepted)
        .drop(prediction_col)
    )


class NgramHasher:
    """Computes 64-bit hashes of character n-grams, ignoring case and collapsing word separators to one space."""

    def __init__(self):
        self._symbols = np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield, for each batch of texts, its row slice and the distinct n-gram hashes of each text."""
        for rows in slices(texts, max_bytes=1 << 17, max_rows=256):
            yield rows, [self._hashes(text) for text in strings(texts[rows])]

    def _hashes(self, text: str) -> np.ndarray:
        symbols = self._fold(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
        is_space = symbols == _SPACE
        symbols = symbols[np.append(True, ~(is_space[1:] & is_space[:-1]))].astype(
            np.uint64
        )
        hashes = symbols * _HASH_MULTIPLIER
        hashes_by_length = [hashes[symbols != _SPACE]]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ symbols[offset:]) * _HASH_MULTIPLIER
            hashes_by_length.append(hashes)
        ngrams = np.concatenate(hashes_by_length)
        ngrams.sort()
        return np.append(ngrams[:1], ngrams[1:].compress(ngrams[1:] != ngrams[:-1]))

    def _fold(self, codepoints: np.ndarray) -> np.ndarray:
        """Lowercase letters and marks and map everything else to a space, using a lookup table grown on demand."""
        required_size = min(int(codepoints.max()), _LETTER_CODEPOINT_LIMIT) + 1
        if required_size > len(self._symbols):
            characters = map(chr, range(len(self._symbols), required_size))
            new_symbols = [
                (
                    ord(char.lower()[0])
                    if unicodedata.category(char)[0] in "LM"
                    else _SPACE
                )
                for char in characters
            ]
            self._symbols = np.append(self._symbols, np.array(new_symbols, np.uint32))
        return self._symbols.take(codepoints, mode="clip")


class SpectrumKernel:
    """The blended-spectrum presence kernel between texts and a fixed set of landmarks."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        self._spectra = NgramHasher()
        self._landmarks = landmarks
        self._lengths = _lengths(landmarks)
        ngram_ids, ngrams = pd.factorize(np.concatenate(landmarks))
        self._grams = pd.Index(ngrams)
        landmark_ids = _ngram_text_indices(landmarks)
        counts = np.bincount(ngram_ids)

        is_common = counts > np.sort(counts)[:-_MAX_COMMON_NGRAMS].max(
            initial=int(_COMMON_NGRAM_SHARE * len(landmarks))
        )
        common_mask = is_common[ngram_ids]
        self._rows = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self._common = np.zeros((is_common.sum(), len(landmarks)), np.float32)
        self._common[self._rows[ngram_ids[common_mask]], landmark_ids[common_mask]] = 1
        self._rare_holders = landmark_ids[~common_mask][
            np.argsort(ngram_ids[~common_mask])
        ]
        self._rare_offsets = sizes_to_offsets(np.where(is_common, 0, counts))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        kernel = np.zeros((len(texts), len(self._lengths)))
        for rows, spectra in self._spectra(texts):
            kernel[rows] = self._compare(spectra)
        return kernel

    def among_landmarks(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return np.vstack([self._compare([ngrams]) for ngrams in self._landmarks])

    def _compare(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        ngram_ids = self._grams.get_indexer(np.concatenate(spectra))
        is_known = ngram_ids >= 0
        text_ids = _ngram_text_indices(spectra)[is_known]
        ngram_ids = ngram_ids[is_known]
        rows = self._rows[ngram_ids]
        common_mask = rows >= 0
        presence = np.zeros((len(spectra), len(self._common)), np.float32)
        presence[text_ids[common_mask], rows[common_mask]] = 1
        shared_counts = presence @ self._common + self._rare_shared(
            text_ids[~common_mask], ngram_ids[~common_mask], len(spectra)
        )
        return shared_counts / np.outer(_lengths(spectra), self._lengths)

    def _rare_shared(
        self, text_ids: np.ndarray, ngram_ids: np.ndarray, texts: int
    ) -> np.ndarray:
        """Count the rare n-grams each text shares with each landmark, given parallel arrays of text and n-gram ids."""
        starts = self._rare_offsets[ngram_ids]
        num_landmarks = len(self._lengths)
        counts = self._rare_offsets[ngram_ids + 1] - starts
        offsets = sizes_to_offsets(counts)
        landmark_ids = self._rare_holders[
            np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        ]
        return np.bincount(
            np.repeat(text_ids * num_landmarks, counts) + landmark_ids,
            minlength=texts * num_landmarks,
        ).reshape(texts, num_landmarks)


def _lengths(spectra: Sequence[np.ndarray]) -> np.ndarray:
    return np.sqrt([len(ngrams) or 1 for ngrams in spectra])


def _ngram_text_indices(spectra: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of the source text for each n-gram in the concatenated spectra."""
    return np.repeat(np.arange(len(spectra)), [len(ngrams) for ngrams in spectra])


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _stratified_sample(
    valid_df: DataFrame, lang_stats: Sequence[Row], max_per_language: int
) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language, with their row number in ``place``.

    Texts are downsampled before the shuffle by keeping one hash bucket per language. The bucket is that of a
    text known to be in the language, so every language keeps at least one text.
    """
    params_by_lang = (
        (lang, [max(num_texts // max_per_language, 1), min_hash])
        for lang, num_texts, min_hash in lang_stats
    )
    bucket_params = F.create_map(*map(F.lit, chain(*params_by_lang)))[F.col("lang")]
    sampled = valid_df.where(
        F.pmod("draw", bucket_params[0]) == F.pmod(bucket_params[1], bucket_params[0])
    ).distinct()
    ranked = sampled.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked.where(F.col("place") <= max_per_language)


def _landmarks(
    sample: DataFrame, max_per_language: int, ngram_budget: int
) -> tuple[np.ndarray, ...]:
    """Collect the n-grams of up to ``max_per_language`` texts per language, at most ``ngram_budget`` per language."""

    @F.arrow_udf("bigint")
    def count_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(ngrams) for _, spectra in NgramHasher()(texts) for ngrams in spectra],
            pa.int64(),
        )

    @F.arrow_udf("binary")
    def serialise_ngrams(texts: pa.Array) -> pa.Array:
        all_spectra = (
            ngrams for _, spectra in NgramHasher()(texts) for ngrams in spectra
        )
        return pa.array(
            [
                ngrams[:: ceil(len(ngrams) / ngram_budget) or 1].tobytes()
                for ngrams in all_spectra
            ],
            pa.binary(),
        )

    sizes = sample.repartition(FIT_TASKS).select(
        "lang", "place", count_ngrams("text").alias("size")
    )
    window = Window.partitionBy("lang").orderBy(
        F.greatest("size", F.lit(ngram_budget // max_per_language)), "place"
    )
    ranked = sizes.withColumns(
        {"turn": F.row_number().over(window), "taken": F.sum("size").over(window)}
    )
    selected = ranked.where(
        f"turn = 1 OR turn <= {max_per_language} AND taken <= {ngram_budget}"
    )
    texts = sample.join(F.broadcast(selected), ["lang", "place"])
    spectra = sorted(texts.select("lang", "place", serialise_ngrams("text")).collect())
    return tuple(np.frombuffer(row[-1], np.uint64) for row in spectra)


def _compute_normal_equations(
    sample: DataFrame,
    get_kernel: Callable[[], SpectrumKernel],
    languages: tuple[str, ...],
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` for the sample's kernel matrix and one-hot labels by summing per-partition results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            features = get_kernel()(batch["text"])
            labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            batch_sum = features.T @ np.hstack([features, labels])
            total = batch_sum if total is None else total + batch_sum
        if total is not None:
            yield pa.record_batch({"height": [len(total)], "cells": [total.tobytes()]})

    repartitioned = sample.select("lang", "text").repartition(FIT_TASKS)
    partial_sums = repartitioned.mapInArrow(
        sum_partition, "height bigint, cells binary"
    ).collect()
    return sum(
        np.frombuffer(cells).reshape(height, -1) for height, cells in partial_sums
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    get_kernel = cache_per_worker(docs.sparkSession, SpectrumKernel, model.landmarks)
    languages = model.languages
    weights = model.weights

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        outputs = get_kernel()(texts) @ weights
        positive_outputs = np.maximum(outputs, 0)
        scores = positive_outputs.max(axis=1) / (
            positive_outputs.sum(axis=1) + NO_LANGUAGE_WEIGHT
        )
        predictions = pa.array(languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    # Mark the UDF as nondeterministic so Spark evaluates it once per text, not again for each filter on its result.
    return F.when(_has_letter(), predict.asNondeterministic()("text")).otherwise(
        undetermined
    )

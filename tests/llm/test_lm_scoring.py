"""Tests that compare the Bloom filter language model with exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from millplan.llm import jobs, lm_scoring, lots, tasks
from millplan.llm.count_filter import (
    LEVEL_COUNTS,
    LEVEL_STARTS,
    CountFilter,
    build_shard,
    mix64,
    tags,
)
from millplan.llm.frames import BROADCAST_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    track_max_input_bytes,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, configured, to_records, to_sorted_tuples

END = object()
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"{generate_text(n, 60)} the cat sat on the mat" for n in range(40)),
]
ROWS_TO_SCORE = make_rows_with_ids(
    [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[-1],
        generate_text(99, 4000),
        "mat the on sat cat the",
        "the cat sat on the mat",
    ]
)


class ReferenceModel:
    """Reference n-gram model using interpolated Witten-Bell smoothing on exact counts."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.total = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    def grams(self, text):
        tokens = (END, *split_words(text), END)
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - length : end]
                for length in range(1, min(self.order, end) + 1)
            ]

    def figures(self, text):
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in self.grams(text):
            prob = (self.counts[unigram] + 1) / (self.total + self.successors[()] + 1)
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in self.counts)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                if n_successors := self.successors[ngram[:-1]]:
                    prob = (self.counts[ngram] + n_successors * prob) / (
                        self.counts[ngram[:-1]] + n_successors
                    )
            score += math.log10(prob)
        return n_tokens, n_known, base_score, score


def test_count_filter_never_undercounts_and_rarely_overcounts():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.7, 20_000)
    shard = build_shard(keys[:20_000], counts)
    levels = CountFilter(shard, np.array([0, len(shard)])).levels(
        np.zeros(len(keys), np.int64), tags(keys)
    )
    true_levels = np.searchsorted(
        LEVEL_STARTS, np.append(counts, np.zeros(20_000)), side="right"
    )
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.02
    assert np.abs(np.log2(LEVEL_COUNTS[true_levels[:20_000]] / counts)).max() <= 0.25


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.fit_ngrams(
        documents(spark, enumerate(TRAINING_TEXTS)), order=3, grams_per_shard=1500
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    return to_sorted_tuples(
        lm_scoring.score_texts(documents(spark, ROWS_TO_SCORE), model, common_words=100)
    )


def test_baseline_matches_reference_and_score_is_within_tolerance(model, scores):
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    expected = to_sorted_tuples(
        [(doc_id, *reference.figures(text)) for doc_id, text in ROWS_TO_SCORE]
    )
    assert model.layout.gram_shards > 2
    assert_same_rows([row[:4] for row in scores], [row[:4] for row in expected], 1e-9)
    for actual, (_, n_tokens, _, _, expected_score) in zip(scores, expected):
        assert actual[4] < 0 and abs(actual[4] - expected_score) < 0.4 + 0.05 * n_tokens


def test_word_order_affects_score_but_not_baseline(scores):
    shuffled, fluent = scores[-4:-2]
    assert fluent[3] == pytest.approx(shuffled[3]) and fluent[4] > shuffled[4] + 5


def test_scores_match_when_filter_is_too_large_to_broadcast(
    spark, model, scores, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "broadcast_filter", None)
    with configured(
        spark,
        {BROADCAST_SETTING: "0", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        assert_same_rows(
            lm_scoring.score_texts(documents(spark, ROWS_TO_SCORE), model),
            scores,
            1e-12,
        )


def test_duplicate_rows_are_preserved_without_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr(lots, "_COPIES_PER_RUN", 7)
    docs_df = documents(
        spark, [(None, "the cat")] * 100 + [(1, "the cat")] * 14 + [(2, None)]
    )
    with configured(spark, {BROADCAST_SETTING: "0"}):
        non_broadcast_rows = to_sorted_tuples(lm_scoring.score_texts(docs_df, model))
    assert Counter(row[0] for row in non_broadcast_rows) == {None: 100, 1: 14, 2: 1}
    assert_same_rows(lm_scoring.score_texts(docs_df, model), non_broadcast_rows, 1e-12)


def test_large_partition_is_fitted_and_scored_in_bounded_batches(spark, monkeypatch):
    body = generate_text(0, 1000)
    docs_df = documents(spark, [(n, f"{n} {body}") for n in range(2500)]).coalesce(1)
    max_batch_bytes = track_max_input_bytes(spark, monkeypatch, tasks, "slices")
    fitted_model = lm_scoring.fit_ngrams(docs_df)
    max_scoring_bytes = track_max_input_bytes(spark, monkeypatch, lm_scoring, "Tokens")
    scored_df = lm_scoring.score_texts(docs_df, fitted_model).select(
        "doc_id", "n_tokens", "n_known"
    )
    assert_same_rows(scored_df, [(n, 1002, 1002) for n in range(2500)])
    assert fitted_model.layout.tokens == 2500 * 1002
    assert 0 < max_batch_bytes.value < 4.5e6 and 0 < max_scoring_bytes.value < 1.2e6


def test_empty_training_and_scoring_input(spark):
    empty_model = lm_scoring.fit_ngrams(documents(spark, []))
    assert_same_rows(
        lm_scoring.score_texts(documents(spark, [(1, "a b")]), empty_model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert lm_scoring.score_texts(documents(spark, []), empty_model).count() == 0


def test_language_model_scores_job_on_sample_data(spark, samples):
    texts = {
        row["doc_id"]: row["text"] for row in load_sample_rows(samples, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    rows = to_records(jobs.language_model_scores(spark, samples / "sf0.001"))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            reference.total,
        )
        expected = reference.figures(texts[row["doc_id"]])[:3]
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected, rel=1e-11
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0

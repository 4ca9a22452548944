"""Tests for language identification, covering the spectrum kernel and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from millplan.llm import jobs, language
from tests.llm.corpus import (
    documents,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
    table,
)
from tests.support import assert_same_rows, to_records

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ung ber ein ta mi",
    "cc": "да ни ко ту ле",
}
SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 4
    rows = [
        (n, generate_text(n, 3 + n % 50, SYLLABLES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [
        (None, rows[-1][1], "cc"),
        rows[0],
        (900, None, "dd"),
        (901, "12 34", "ee"),
        (902, "no label", None),
    ]
    return language.fit_language_model(
        table(spark, rows, SCHEMA), sample_size=150, landmarks=45
    )


def grams(text):
    padded = f" {text} "
    return {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    } - {" "}


def reference_kernel(texts, landmarks):
    landmark_ngrams = list(map(grams, landmarks))
    return [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in landmark_ngrams]
        for a in map(grams, texts)
    ]


def generate_ideographs(seed, length):
    """Generate a synthetic text of random CJK ideographs."""
    return "".join(
        map(chr, np.random.default_rng(seed).integers(0x4E00, 0x9FA5, length))
    )


def build_kernel(landmarks):
    return language.SpectrumKernel(
        [
            spectrum
            for _, spectra in language.NgramHasher()(pa.array(landmarks))
            for spectrum in spectra
        ]
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    similarities = build_kernel(["banana band", "éa"])(
        pa.array(["BANDANA,  12 Éa!", None])
    )
    ngrams = grams("bandana éa")
    expected = [
        len(ngrams & other) / (len(ngrams) * len(other)) ** 0.5
        for other in map(grams, ("banana band", "éa"))
    ]
    assert similarities.tolist() == [pytest.approx(expected), [0, 0]]


def test_kernel_is_exact_for_long_texts_with_large_alphabet():
    long_text = generate_ideographs(0, 80_000)
    landmarks = [
        long_text[:300],
        long_text[200:900],
        *(
            generate_text(n, 20, SYLLABLES[lang])
            for lang in SYLLABLES
            for n in range(30)
        ),
    ]
    texts = [
        long_text,
        "",
        f"{long_text[:40_000]} {generate_text(99, 50)}",
        generate_text(98, 9),
    ]
    kernel = build_kernel(landmarks)
    assert len(grams(long_text)) > 200_000
    np.testing.assert_allclose(
        kernel(pa.array(texts)), reference_kernel(texts, landmarks)
    )
    np.testing.assert_allclose(
        kernel.among_landmarks(), reference_kernel(landmarks, landmarks)
    )


def test_fit_limits_landmarks_and_keeps_rare_languages(model):
    assert model.languages == ("aa", "bb", "cc") and len(model.landmarks) == 15 + 15 + 4


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (n, generate_text(n, 5 + n, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    fitted_model = language.fit_language_model(
        table(spark, rows, SCHEMA), landmarks=len(rows)
    )
    train_texts = [row[1] for row in rows]
    test_texts = [generate_text(-n, 12, SYLLABLES[lang]) for n, _, lang in rows]
    one_hot_labels = [
        [float(lang == other) for other in SYLLABLES] for _, _, lang in rows
    ]
    dual_coefs = np.linalg.solve(
        reference_kernel(train_texts, train_texts)
        + language.RIDGE_PENALTY * np.eye(len(rows)),
        one_hot_labels,
    )
    scores = (
        language.SpectrumKernel(fitted_model.landmarks)(pa.array(test_texts))
        @ fitted_model.weights
    )
    np.testing.assert_allclose(
        scores, reference_kernel(test_texts, train_texts) @ dual_coefs, atol=1e-8
    )


@pytest.mark.parametrize("others", [0, 60], ids=["alone", "beside_another_language"])
def test_learns_language_from_100000_duplicate_rows(spark, others):
    duplicates = spark.range(100_000).selectExpr(
        "7L AS doc_id", "'кони дале туда' AS text", "'cc' AS lang"
    )
    docs = duplicates.union(
        table(
            spark,
            [(n, generate_text(n, 20), "aa") for n in range(others)],
            SCHEMA,
            clashing=False,
        )
    )
    assert (
        language.filter_by_language(
            docs, language.fit_language_model(docs), languages=("cc",)
        ).count()
        == 100_000
    )


def test_small_sample_keeps_one_text_per_language(spark):
    rows = [
        (n, generate_text(n, 9, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 300)
    ]
    assert (
        len(
            language.fit_language_model(
                table(spark, rows, SCHEMA), sample_size=3
            ).landmarks
        )
        == 3
    )


def test_landmarks_stay_within_byte_budget_for_long_training_texts(spark):
    rows = [(n, generate_text(n, 30), "aa") for n in range(20)] + [
        (n, generate_ideographs(n, 80_000), "dd") for n in range(6)
    ]
    rows += [
        (
            n,
            f"{generate_text(n, 9, SYLLABLES['cc'])} {generate_ideographs(n, 80_000 * (n == 9))}",
            "cc",
        )
        for n in range(9, 14)
    ]
    fitted_model = language.fit_language_model(
        table(spark, rows, SCHEMA), landmark_bytes=3 << 20
    )
    assert (
        sum(landmark.nbytes for landmark in fitted_model.landmarks) <= 3 << 20
        and len(fitted_model.landmarks) == 20 + 4 + 1
    )
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(99, 30),
                generate_text(99, 9, SYLLABLES["cc"]),
                generate_ideographs(99, 80_000),
            ]
        ),
    )
    assert [
        row.lang_pred
        for row in sorted(language.with_language(docs, fitted_model).collect())
    ] == ["aa", "cc", "dd"]


def test_classifies_unseen_and_edge_case_texts(spark, model):
    expected = {
        generate_text(1000 + n, 4 + 5 * n, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for n in range(15)
    }
    expected |= dict.fromkeys([None, "", " 12 ?! \U0001f600"], "und") | {
        "1 " * 300_000 + "кони дале": "cc"
    }
    rows = make_rows_with_ids(expected)
    predictions = language.with_language(documents(spark, rows), model)
    assert_same_rows(
        predictions.selectExpr(
            "doc_id",
            "lang_pred",
            "prediction",
            "if(lang_pred = 'und', score = 0, score < 1)",
        ),
        [(doc_id, expected[text], "prediction", True) for doc_id, text in rows],
    )


def test_filters_out_unknown_and_unselected_languages(spark, model):
    texts = [
        generate_text(7, 30),
        generate_text(7, 30, SYLLABLES["bb"]),
        generate_text(7, 30, "漢 字 語 文 日 本"),
        "404",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id"), [(0,), (1,)])
    assert_same_rows(
        language.filter_by_language(docs, model, languages=("bb",)).select("doc_id"),
        [(1,)],
    )


def test_handles_empty_training_and_prediction_input(spark, model):
    untrained_model = language.fit_language_model(table(spark, [], SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert_same_rows(
        language.with_language(docs, untrained_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(
        language.filter_by_language(docs, untrained_model).select("doc_id"), [(1,)]
    )
    assert language.filter_by_language(documents(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample_documents(spark, samples):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load_sample_rows(samples, "documents", "sf0.01")
    }
    rows = to_records(jobs.identify_languages(spark, samples / "sf0.01"))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.25 < len(is_correct) / len(rows) < 0.42
    assert np.mean(is_correct) > 0.98 and all(0 <= row["score"] <= 1 for row in rows)

"""Tests for the pipeline from documents to packed sequences. The PII and the secret used here are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from millplan.llm.jobs import BYTE_TOKENIZER
from millplan.llm.word_cache import read_tokenizer
from millplan.storage.scratch import new_scratch_path, scratch_step
from tests.llm.corpus import EDGE_CASE_TEXTS, make_rows_with_ids, generate_text, table
from tests.support import to_records, run_in_parallel

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_text(n, 100 + 40 * n) for n in range(12)}
    dirty_texts = {
        20: clean_texts[3],
        21: clean_texts[11].upper(),
        22: None,
        23: "0 1 2",
        24: f"{generate_text(24, 50)} ann@mail.example",
    }
    dirty_texts[26] = f'{generate_text(26, 50)} token = "0123456789abcdef"'
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    rows += [rows[0], (25, generate_text(25, 60, "漢 字 語 文"), None, None, None)]
    table(spark, rows, SCHEMA, clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    ids_by_doc = {}
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    with scratch_step(spark):
        segments = to_records(corpus_pipeline.run(spark, str(tmp_path)))
        assert len(list(Path(new_scratch_path(spark)).parent.rglob("_SUCCESS"))) == 1
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        ids_by_doc.setdefault(segment["doc_id"], []).extend(
            np.frombuffer(segment["ids"], "<u4").tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {
        24: f"{generate_text(24, 50)} [EMAIL]",
        26: f'{generate_text(26, 50)} token = "[SECRET]"',
    }


def test_deduplicates_100000_identical_rows(spark, tmp_path):
    duplicates = spark.range(100_000).selectExpr(
        "7L AS doc_id", "'kalo mine suta' AS text", "'aa' AS lang"
    )
    duplicates.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        segment["doc_id"]
        for segment in to_records(corpus_pipeline.run(spark, str(tmp_path)))
    ] == [7]


@pytest.mark.parametrize(
    "texts",
    [[], make_rows_with_ids([*EDGE_CASE_TEXTS, "mail ann@mail.example"])],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_case_and_empty_input_in_isolation(spark, texts):
    docs = table(
        spark,
        [(doc_id, text, text and "aa", None, None) for doc_id, text in texts],
        SCHEMA,
    )
    stages = dict(corpus_pipeline.STAGES)
    futures = run_in_parallel(
        lambda name: stages[name](spark, docs, "").toArrow(), stages
    )
    language_filtered, deduplicated, redacted, packed = (
        future.result() for future in futures.values()
    )

    assert (
        language_filtered.schema.names
        == deduplicated.schema.names
        == redacted.schema.names
        == docs.columns
    )
    assert all(row["text"].strip() for row in to_records(language_filtered))
    assert (len(deduplicated), len(redacted)) == ((7, 11) if texts else (0, 0))
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in to_records(redacted)
    )
    assert packed["start"].to_pylist().count(0) == len(texts)

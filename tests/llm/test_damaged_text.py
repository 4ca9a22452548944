"""Tests that jobs tolerate invalid UTF-8, which occurs in web crawls. The malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from millplan.catalog import discover_jobs
from millplan.cli import main
from millplan.llm import jobs
from tests.support import run_in_parallel

JOBS = discover_jobs(jobs)
TEXT_JOBS = [
    name for name in JOBS if name not in ("exact_top_scores", "nearest_neighbours")
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("damaged")
    invalid_utf8 = F.lit(b"<p>caf\xe9 cut \xe2\x82 short \xff").cast("string")
    df = spark.range(1, numPartitions=1).withColumn("text", invalid_utf8)
    df.selectExpr("id AS doc_id", "text", "'aa' AS lang").write.parquet(
        str(source_dir / "documents.parquet")
    )
    df.selectExpr(
        "id AS page_id", "'//a.example' AS url", "text AS html"
    ).write.parquet(str(source_dir / "pages.parquet"))
    return source_dir


@pytest.fixture(scope="module")
def results(spark, source):
    job_options = {"phrase_collocations": {"min_count": 1, "top": 1}}
    return run_in_parallel(
        lambda name: JOBS[name](spark, source, **job_options.get(name, {})).collect(),
        TEXT_JOBS,
    )


@pytest.mark.parametrize("name", TEXT_JOBS)
def test_job_returns_a_row_for_invalid_utf8(results, name):
    assert len(results[name].result()) == 1


def test_cli_writes_replacement_characters_for_invalid_utf8(spark, source, tmp_path):
    assert main(["page_texts", str(source), "--output", str(tmp_path)], JOBS) == 0
    assert (
        spark.read.parquet(str(tmp_path / "results" / "page_texts")).first().text
        == "caf� cut � short �"
    )

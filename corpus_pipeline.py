"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the source folder. Every stage except the last
preserves its input columns, including extra columns of any name; the last ignores extra columns. Texts are
never truncated, and every stage returns an empty table for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.llm import language, pii, simhash
from millplan.llm.jobs import pack_with_checksums, read_table
from millplan.session import apply_defaults
from millplan.storage.scratch import run_in_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents that match none of its languages.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows and rows without an id or
    label are each classified by their text.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null ids sort last, identical rows are kept once, and null and empty texts count as duplicates of each other.
    """
    apply_defaults(spark)
    return simhash.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and secrets with placeholder tags, and recompute ``n_chars``.

    All rows are kept, including duplicates. Texts without PII are unchanged, and a null text has a null length.
    """
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return the packed segments with their ids and positions.

    A null or empty text yields only its separator. Rows with null or duplicate ids are packed once per occurrence.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each result as Parquet for the next stage."""
    apply_defaults(spark)
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_in_stages(read_table(spark, sf_dir, "documents"), stages)

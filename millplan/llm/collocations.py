"""Mine collocations: phrases whose parts rarely occur apart, scored by the minimum Dice coefficient over all splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.llm.phrase_counts import find_frequent_phrases
from millplan.operators.joins import join_aggregated
from millplan.storage.scratch import materialize

MIN_COUNT = 30
MAX_PHRASE_WORDS = 4
TOP_PHRASES = 2000
NESTED_PERCENT = 80
# Scores are Dice coefficients in millionths, rounded down.
SCORE_SCALE = 1_000_000

# Each language's phrases are first ranked within this many salt buckets to limit partition skew.
_NUM_SALT_BUCKETS = 1024
_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    top: int = TOP_PHRASES,
    nested_percent: int = NESTED_PERCENT,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` across the ``text`` of all rows, with a 1-based ``rank``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. The columns ``a``, ``l``, ``r``
    and ``score`` come from :func:`score_phrases`, and ``n`` is the language's total word count. A candidate is
    dropped if a longer one containing it accounts for at least ``nested_percent`` percent of its occurrences.
    Score ties are broken by descending frequency, then by ascending ``phrase``.

    A null language becomes ``und``, null or empty texts have no words, and texts are never truncated. Duplicate
    rows are each counted, empty input gives empty output, and other columns are ignored.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words.")
    counts_df = materialize(find_frequent_phrases(docs, min_count, max_words))
    totals_df = counts_df.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    scored_df = score_phrases(drop_nested_phrases(counts_df, nested_percent), counts_df)
    top_per_bucket_df = _rank_top_phrases(
        scored_df, top, F.pmod(F.hash("phrase"), F.lit(_NUM_SALT_BUCKETS))
    )
    return (
        _rank_top_phrases(top_per_bucket_df, top)
        .join(totals_df, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def drop_nested_phrases(
    counts_df: DataFrame, nested_percent: int = NESTED_PERCENT
) -> DataFrame:
    """Return the multi-word phrases, excluding those that mostly occur inside a single longer phrase."""
    candidates_df = counts_df.filter(F.col("phrase").contains(" "))
    words = F.split("phrase", " ")
    subphrases_df = (
        candidates_df.filter(F.size(words) > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.size(words) - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("size") + 1))
        )
        .withColumn(
            "phrase", F.array_join(F.slice(words, F.col("first"), F.col("size")), " ")
        )
    )
    joined_df = join_aggregated(
        candidates_df,
        subphrases_df.groupBy(*_PHRASE_KEY).agg(F.max("count").alias("longer")),
        _PHRASE_KEY,
    )
    is_standalone = F.isnull("longer") | (
        100 * _widen_count("longer") < nested_percent * _widen_count("count")
    )
    return joined_df.filter(is_standalone).drop("longer")


def score_phrases(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each candidate's count ``a``, its lowest split ``score``, and that split's part counts ``l`` and ``r``.

    A part is at least as frequent as its phrase, so it is always present in ``counts_df``. Ties use the first split.
    """
    num_words = F.size(F.split("phrase", " "))
    split_index = F.col("cut")
    splits_df = candidates_df.withColumnRenamed("count", "a").withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    )
    for count_column, start, length in (
        ("l", 1, split_index),
        ("r", split_index + 1, num_words - split_index),
    ):
        part = F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
        part_counts_df = counts_df.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(count_column)
        )
        splits_df = (
            splits_df.withColumn("part", part)
            .join(part_counts_df, ["lang", "part"])
            .drop("part")
        )
    score = F.call_function(
        "div",
        2 * SCORE_SCALE * _widen_count("a"),
        _widen_count("l") + _widen_count("r"),
    ).alias("score")
    min_split_df = splits_df.groupBy(*_PHRASE_KEY, "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_split_df.select(
        *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _widen_count(column_name: str) -> Column:
    """Cast a count column to decimal so that multiplying it cannot overflow."""
    return F.col(column_name).cast("decimal(20,0)")


def _rank_top_phrases(
    scored_df: DataFrame, top: int, *salt_columns: Column
) -> DataFrame:
    rank_window = Window.partitionBy("lang", *salt_columns).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    return scored_df.withColumn(
        "rank", F.row_number().over(rank_window).cast("bigint")
    ).filter(F.col("rank") <= top)

"""Infer an export's date format from all of its date strings.

A string such as ``04/03/2025`` could be in March or April, but one ``31/03/2025`` in the same export resolves the
ambiguity. Each export is therefore assigned the format that parses the most strings, regardless of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.parsing import parse_time, parse_time_as
from millplan.operators.joins import join_aggregated

# Candidate formats as Spark datetime patterns. Ties go to the one listed first.
DATE_FORMATS = (
    *("d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "d/M/yy", "d.M.yy"),
    *("M/d/yyyy", "M-d-yyyy", "M/d/yy"),
    *("yyyy-M-d", "yyyy/M/d", "yyyyMMdd"),
)

_OPTIONAL_TIME_FORMAT = "[ h:mm[:ss] a][ H:mm[:ss]]['T'H:mm[:ss]]"
# Spark would parse this as a signed year, which can overflow a timestamp.
_LONG_YEAR = "[+-][0-9]{5}"


def infer_date_formats(
    df: DataFrame, input_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return, for each group, the ``date_format`` that parses the most non-standard date strings.

    Of the group's ``text_rows``, ``standard_rows`` parse without a format, ``gained_rows`` parse with the inferred
    format, and ``unread_rows`` remain unparsed. The format is null if no candidate parses an additional row, and
    ``is_ambiguous`` flags a tie. Null and blank strings are ignored, and duplicates count once per occurrence.
    """
    text = F.col(input_col)
    is_standard = F.col("is_standard")

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    value_counts = df.filter(F.trim(text) != "").groupBy(*group_cols, input_col).count()
    flagged = value_counts.withColumn("is_standard", parse_time(text).isNotNull())
    match_counts = (
        count_rows_where(~is_standard & _parse_timestamp(text, fmt).isNotNull())
        for fmt in DATE_FORMATS
    )
    group_counts = flagged.groupBy(*group_cols).agg(
        count_rows_where(F.lit(True)).alias("text_rows"),
        count_rows_where(is_standard).alias("standard_rows"),
        F.array(*match_counts).alias("gains"),
    )
    max_matches = F.array_max("gains")
    best_format = F.element_at(
        F.lit(list(DATE_FORMATS)), F.array_position("gains", max_matches).cast("int")
    )
    return group_counts.select(
        *group_cols,
        F.when(max_matches > 0, best_format).alias("date_format"),
        (
            (max_matches > 0)
            & (F.size(F.filter("gains", lambda count: count == max_matches)) > 1)
        ).alias("is_ambiguous"),
        "text_rows",
        "standard_rows",
        max_matches.alias("gained_rows"),
        (F.col("text_rows") - F.col("standard_rows") - max_matches).alias(
            "unread_rows"
        ),
    )


def with_inferred_timestamps(
    df: DataFrame, input_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, trying the standard formats and then the group's inferred format.

    A time of day may follow the date, and two-digit years map to 2000-2099. The input is scanned twice, and
    ``group_cols`` must not contain nulls.
    """
    text = F.col(input_col)
    format_col = "_date_format"
    formats = infer_date_formats(df, input_col, group_cols).select(
        *group_cols, F.col("date_format").alias(format_col)
    )
    with_format = (
        join_aggregated(df, formats, group_cols)
        if group_cols
        else df.withColumn(format_col, formats.scalar())
    )
    parse_exprs = (
        F.when(F.col(format_col) == fmt, _parse_timestamp(text, fmt))
        for fmt in DATE_FORMATS
    )
    return with_format.select(
        *df.columns, F.coalesce(parse_time(text), *parse_exprs).alias(output_col)
    )


def _parse_timestamp(text: Column, date_format: str) -> Column:
    timestamp = parse_time_as(
        F.when(~text.rlike(_LONG_YEAR), text), date_format + _OPTIONAL_TIME_FORMAT
    )
    return F.when(F.year(timestamp) >= 1, timestamp)

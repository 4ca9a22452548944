"""Normalization of localized quantities, such as ``1.234,5`` or ``12-``, and inference of an export's number format.

Most values are unambiguous, but ``1.234`` and ``1,234`` can each mean just over one or just over a thousand. These
are resolved by majority vote among the export's other values that contain the same separator. Points and commas are
inferred independently, because manually entered cells often use a decimal comma where the rest of the export uses
a point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.parsing import INFER, parse_quantity
from millplan.operators.joins import join_aggregated

POINT, COMMA = "point", "comma"
# The (decimal separator, thousands separator) pair for each format.
NUMBER_FORMATS = {POINT: (".", ","), COMMA: (",", ".")}
DECIMAL, THOUSANDS = "decimal", "thousands"

# Thousands separators accepted in both formats.
_GROUPING_CHARS = " '\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"


def normalize_numbers(
    df: DataFrame,
    raw_cols: Sequence[str],
    number_format: str | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Normalize the strings in ``raw_cols`` to use a decimal point, a leading sign and no thousands separators.

    ``number_format`` is ``point`` or ``comma``, naming the decimal separator, or ``infer`` to infer it per group.
    Negative numbers may use a trailing minus or parentheses. Values that do not match the format are left unchanged,
    as are all values if no format is given. Inference scans the input twice, and ``group_cols`` must not contain nulls.
    """
    if number_format is None:
        return df
    if number_format in NUMBER_FORMATS:
        return df.withColumns(
            {
                name: F.coalesce(
                    _normalize_with_format(F.col(name), number_format), name
                )
                for name in raw_cols
            }
        )
    if number_format != INFER:
        raise ValueError(
            f"Unknown number format {number_format!r}; choose {', '.join(NUMBER_FORMATS)} or {INFER}."
        )
    separators_df = infer_number_separators(df, raw_cols, group_cols).select(
        *group_cols, F.struct("lone_point", "lone_comma").alias("_marks")
    )
    enriched_df = (
        join_aggregated(df, separators_df, group_cols)
        if group_cols
        else df.withColumn("_marks", separators_df.scalar())
    )
    return enriched_df.withColumns(
        {
            name: _normalize_with_inferred_separators(F.col(name), F.col("_marks"))
            for name in raw_cols
        }
    ).select(*df.columns)


def infer_number_separators(
    df: DataFrame, raw_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Infer per group whether a ``lone_point`` and a ``lone_comma`` are ``decimal`` or ``thousands`` separators.

    On a tie, a point defaults to decimal and a comma is null, to avoid a guess that could be off by a factor of a
    thousand. The group's ``text_cells`` count is broken down into ``standard_cells`` (parsed the same as without a
    format), ``changed_cells`` (parsed as a different number), ``gained_cells`` (parseable only with inference) and
    ``unread_cells`` (unparseable). Null and blank values are ignored, and duplicates count once per occurrence.
    """
    text, matches_point, matches_comma, is_standard = map(
        F.col, ("text", POINT, COMMA, "is_standard")
    )
    has_point = text.contains(".")
    has_comma = text.contains(",")
    matches_both = matches_point & matches_comma

    def count_cells(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def compute_comma_margin(condition: Column) -> Column:
        return count_cells(condition & matches_comma) - count_cells(
            condition & matches_point
        )

    values_df = df.select(
        *group_cols, F.explode(F.array(*raw_cols)).alias("text")
    ).filter(F.trim(text) != "")
    format_flags = {name: _matches_number_format(text, name) for name in NUMBER_FORMATS}
    counts_df = (
        values_df.groupBy(*group_cols, "text")
        .count()
        .withColumns(format_flags | {"is_standard": parse_quantity(text).isNotNull()})
    )

    point_is_thousands = compute_comma_margin(has_point) > 0
    comma_margin = compute_comma_margin(has_comma)
    changed_count = F.when(
        point_is_thousands, count_cells(is_standard & matches_both & has_point)
    ).otherwise(0)
    unresolved_count = F.when(
        comma_margin == 0, count_cells(matches_both & has_comma)
    ).otherwise(0)
    is_in_range = parse_quantity(F.col("standard")).isNotNull()
    recovered_count = count_cells(~is_standard & is_in_range) - unresolved_count
    normalized_df = counts_df.withColumn(
        "standard",
        F.coalesce(*(_normalize_with_format(text, name) for name in NUMBER_FORMATS)),
    )
    return normalized_df.groupBy(*group_cols).agg(
        F.when(point_is_thousands, THOUSANDS).otherwise(DECIMAL).alias("lone_point"),
        F.when(comma_margin > 0, DECIMAL)
        .when(comma_margin < 0, THOUSANDS)
        .alias("lone_comma"),
        count_cells(F.lit(True)).alias("text_cells"),
        (count_cells(is_standard) - changed_count).alias("standard_cells"),
        changed_count.alias("changed_cells"),
        recovered_count.alias("gained_cells"),
        (count_cells(~is_standard) - recovered_count).alias("unread_cells"),
    )


def _matches_number_format(raw: Column, number_format: str) -> Column:
    decimal_sep, thousands_sep = NUMBER_FORMATS[number_format]
    grouping_pattern = "|".join(
        f"(?:[{separators}][0-9]{{3}})++"
        for separators in (thousands_sep, _GROUPING_CHARS)
    )
    number_pattern = f"(?:[1-9][0-9]{{0,2}}(?:{grouping_pattern})|[0-9]++)(?:[{decimal_sep}][0-9]++)?"
    return F.trim(raw).rlike(
        rf"\A(?:[+-]?{number_pattern}|{number_pattern}-|\({number_pattern}\))\z"
    )


def _normalize_with_format(raw: Column, number_format: str) -> Column:
    """Return the normalized number string, or null if the value does not match the format."""
    decimal_sep, thousands_sep = NUMBER_FORMATS[number_format]
    sign = F.when(raw.contains("-") | raw.contains("("), "-").otherwise("")
    digits = F.translate(raw, f"{decimal_sep}{thousands_sep}{_GROUPING_CHARS}+-()", ".")
    return F.when(_matches_number_format(raw, number_format), F.concat(sign, digits))


def _normalize_with_inferred_separators(raw: Column, separators: Column) -> Column:
    point_value = _normalize_with_format(raw, POINT)
    comma_value = _normalize_with_format(raw, COMMA)
    is_unambiguous = ~(
        _matches_number_format(raw, POINT) & _matches_number_format(raw, COMMA)
    )
    return (
        F.when(is_unambiguous, F.coalesce(point_value, comma_value, raw))
        .when(
            ~raw.contains(","),
            F.when(separators["lone_point"] == THOUSANDS, comma_value).otherwise(
                point_value
            ),
        )
        .when(separators["lone_comma"] == DECIMAL, comma_value)
        .when(separators["lone_comma"] == THOUSANDS, point_value)
        .otherwise(raw)
    )

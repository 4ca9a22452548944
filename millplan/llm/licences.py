"""Licence detection by digest lookup on canonicalised text, using only built-in Spark functions.

Texts are canonicalised and hashed. A text matches a licence if its digest equals that of a known variant,
so a text with even one changed word never matches the original. The same lookup is applied to each paragraph
and line, and to each multiline span that has the same prefix and length as a long variant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.constants import typed_lit
from millplan.llm.frames import broadcast_if_small, text_digest, text_or_empty
from millplan.llm.licence_forms import canonicalise_lines
from millplan.llm.licence_texts import (
    NOTICE_PREFIXES,
    get_notice_suffixes,
    get_licence_variants,
)
from millplan.operators.joins import join_aggregated
from millplan.storage.scratch import materialize

# Variants of at least this canonical length are also matched across lines, by a prefix and suffix of _AFFIX_CHARS each.
LONG_VARIANT_MIN_CHARS = 128
_AFFIX_CHARS = 32


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` rows for the full texts, file headers and notices of common licences."""

    def to_dataframe(texts_by_licence: dict[str, list[str]]) -> DataFrame:
        entries = F.explode(
            typed_lit(texts_by_licence, "map<string,array<string>>")
        ).alias("licence", "texts")
        return (
            spark.range(1, numPartitions=1)
            .select(entries)
            .select("licence", F.explode("texts").alias("text"))
        )

    notices = to_dataframe(get_notice_suffixes()).withColumn(
        "opening", F.explode(typed_lit(NOTICE_PREFIXES, "array<string>"))
    )
    return to_dataframe(get_licence_variants()).union(
        notices.select("licence", F.concat_ws(" ", "opening", "text"))
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each ``doc_id`` with the ``digest`` of its canonical text and the licences detected in it.

    ``licence`` is the licence that matches the entire text, or null. ``licences`` contains just that licence if
    there is one, and otherwise the sorted licences that match a line, a paragraph or, for long variants, any span
    of lines. Matches nested in a long variant, such as a sample notice, are excluded. The catalogue can be any
    table with ``licence`` and ``text`` columns; if two licences share a variant, the first in sort order is reported.

    Texts are never truncated, and null or empty texts match nothing. Rows with the same id (including null) and
    digest are deduplicated and counted in ``n_rows``. Empty input gives empty output, and other columns are ignored.
    """
    lookup_df = _build_licence_lookup(
        load_builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), text_digest().alias("key")
    )
    matches = materialize(_look_up(_with_canonical_lines(texts), lookup_df))

    prefix_matches = (
        matches.filter(F.isnotnull("pattern")).select("key", "pattern").distinct()
    )
    full_match_keys = (
        matches.filter(F.col("is_whole") & F.isnotnull("licence"))
        .select("key")
        .distinct()
    )
    multiline_matches = _match_multiline_licences(
        texts,
        materialize(prefix_matches.join(full_match_keys, "key", "left_anti")),
        lookup_df,
    )
    all_matches = join_aggregated(matches, multiline_matches, ["key"]).withColumn(
        "listed", F.explode(F.coalesce("inner", F.array("licence")))
    )
    full_match = F.min(F.when(F.col("is_whole"), F.col("licence")))
    is_counted = F.col("is_whole") & (
        F.isnull("inner") | F.col("listed").eqNullSafe(F.col("inner")[0])
    )
    scanned = all_matches.groupBy("doc_id", "digest").agg(
        full_match.alias("licence"),
        F.when(full_match.isNull(), F.sort_array(F.collect_set("listed")))
        .otherwise(F.array(full_match))
        .alias("licences"),
        F.count_if(is_counted).alias("n_rows"),
    )
    return scanned.withColumn("digest", F.lower(F.hex("digest")))


def _build_licence_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table keyed by ``unit`` digest: variant to ``licence``, and long variant prefix to ``pattern``.

    The pattern is a regex that matches spans of lines with the same prefix, suffix and length as the variant.
    """
    flat_text = F.col("flat")
    variants = _with_canonical_lines(
        catalogue.select("licence", "text").dropna()
    ).withColumn("flat", _remove_newlines(F.col("lines")))
    variant_digests = (
        variants.filter(flat_text != "")
        .groupBy(_canonical_digest(flat_text).alias("unit"))
        .agg(F.min("licence").alias("licence"))
    )
    prefix = F.left(flat_text, F.lit(_AFFIX_CHARS))
    suffix = F.right(flat_text, F.lit(_AFFIX_CHARS))
    prefix_regex, suffix_regex = (
        F.array_join(F.split(affix, ""), r"\n*+") for affix in (prefix, suffix)
    )
    pattern = F.format_string(
        r"(?md)^%s\n*+(?:.\n*+){%d}+%s$",
        prefix_regex,
        F.length(flat_text) - 2 * _AFFIX_CHARS,
        suffix_regex,
    )
    prefix_patterns = (
        variants.filter(F.length(flat_text) >= LONG_VARIANT_MIN_CHARS)
        .select(_prefix_digest(prefix), pattern)
        .toDF("unit", "pattern")
    )
    lookup_df = materialize(
        variant_digests.unionByName(
            prefix_patterns.distinct(), allowMissingColumns=True
        )
    )
    max_value_bytes = (
        lookup_df.agg(F.max(F.octet_length(F.coalesce("licence", "pattern")))).first()[
            0
        ]
        or 0
    )
    return broadcast_if_small(lookup_df, 32 + max_value_bytes)


def _with_canonical_lines(texts: DataFrame) -> DataFrame:
    return _with_column_computed_once(texts, "lines", canonicalise_lines("text")).drop(
        "text"
    )


def _look_up(canonical_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """For each row of canonical ``lines``, return an ``is_whole`` row and one per matched paragraph, line or prefix."""
    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n+")).otherwise(
        F.array()
    )
    segment_digests = F.transform(
        F.concat(paragraphs, F.split(lines, "\n")), _canonical_digest
    )
    prefix_digests = F.transform(
        F.regexp_extract_all(
            lines, F.lit(rf"(?md)^(?=((?:.\n*+){{{_AFFIX_CHARS}}}+)).*+")
        ),
        _prefix_digest,
    )
    hashed = _with_column_computed_once(
        canonical_df, "digest", _canonical_digest(lines)
    )
    join_keys = F.posexplode(
        F.concat(
            F.array("digest"),
            F.array_distinct(F.concat(segment_digests, prefix_digests)),
        )
    ).alias("at", "unit")
    joined = hashed.select("*", join_keys).drop("lines").join(lookup_df, "unit", "left")
    is_matched = F.coalesce("licence", "pattern").isNotNull()
    return (
        joined.withColumn("is_whole", F.col("at") == 0)
        .filter(F.col("is_whole") | is_matched)
        .drop("unit", "at")
    )


def _match_multiline_licences(
    texts: DataFrame, prefix_matches: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return the ``inner`` licences of each distinct text where a prefix match is verified as a complete long variant.

    Matched spans are removed, longest first, and the remaining text is looked up again.
    """

    def remove_match(acc: Column, match: Column) -> Column:
        is_present = acc["lines"].contains(match["run"])
        return F.struct(
            F.replace(acc["lines"], match["run"], F.lit("\n")).alias("lines"),
            F.array_append(acc["long"], F.when(is_present, match["licence"])).alias(
                "long"
            ),
        )

    keys = broadcast_if_small(prefix_matches.select("key"), 32)
    candidates = materialize(
        _with_canonical_lines(
            texts.select("key", "text").join(keys, "key", "left_semi").distinct()
        )
    )
    span = F.explode(
        F.array_distinct(F.regexp_extract_all("lines", "pattern", 0))
    ).alias("run")
    spans = (
        candidates.join(prefix_matches, "key")
        .select("key", span)
        .withColumn("unit", _canonical_digest(F.col("run")))
    )
    longest_first = F.sort_array(
        F.collect_set(F.struct(F.length("run"), "run", "licence")), asc=False
    )
    verified = candidates.join(
        spans.join(lookup_df, "unit").groupBy("key").agg(longest_first.alias("found")),
        "key",
    )
    stripped = F.aggregate(
        "found",
        F.struct("lines", F.array().cast("array<string>").alias("long")),
        remove_match,
    )
    remaining_matches = _look_up(
        verified.select("key", F.inline(F.array(stripped))), lookup_df
    )
    return remaining_matches.groupBy("key").agg(
        F.array_union(F.first("long"), F.collect_set("licence")).alias("inner")
    )


def _with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column by exploding a one-element array, so Spark does not recompute it in each expression that uses it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _canonical_digest(lines: Column) -> Column:
    return F.unhex(F.sha2(_remove_newlines(lines), 256))


def _prefix_digest(lines: Column) -> Column:
    """Hash a prefix with "..." appended, so it cannot collide with a canonical text, which has no punctuation."""
    return _canonical_digest(F.concat(lines, F.lit("...")))

"""Personal data by bootstrapped contextual extraction. Only built-in functions are used.

Well-formed e-mail and IP addresses, card and phone numbers, and assigned secrets are the seeds. The words around
identifiers are the patterns. On the graph between the two, patterns earn confidence from the known identifiers
that they stand beside, and confident patterns pass it on to identifiers of forms that no rule describes.
This follows Snowball (Agichtein and Gravano, 2000).
"""

import warnings
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.llm.frames import unique_column_name, is_broadcastable, text_digest
from millplan.llm.pii_mentions import (
    PII_KINDS,
    corpus_phrases,
    hash_cue_phrase,
    find_mentions,
)
from millplan.operators.joins import join_aggregated
from millplan.storage.scratch import IterationResults, materialize

_SPAN_BYTES = 160
_PAGE_CHARS = 1024
# Confidences have settled once a step raises their sum by no more than this.
_CONVERGENCE_TOLERANCE = 1e-6
# Cues are counted in parts of the corpus, each of which ends at so many 64ths of it.
_PART_ENDS = (1, 8, 64)


@dataclass(frozen=True)
class BootstrapSettings:
    """How readily patterns are trusted."""

    min_confidence: float = 0.7
    min_support: int = 3
    """How many different known identifiers a pattern must stand beside."""
    unknown_weight: float = 0.25
    """How much an identifier that is not yet known counts against a pattern, where a known one counts 1 for it."""
    iterations: int | None = None
    """By default, confidence travels until it settles. If this many steps end it sooner, a warning says so."""


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Each row's ``doc_id`` with the ``spans`` of personal data in its whole text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``, and
    whether it was ``discovered`` by a pattern. Spans are ordered by kind as in ``KINDS``, then by start.
    A secret's span is its value, without the name and the quotes. Seeds of different kinds may overlap;
    discovered spans overlap nothing.

    Null and empty texts have no spans. Rows with null or repeated ids get the spans of their own text,
    no rows give no rows, and other columns are ignored.
    """
    span = F.struct("kind", "start", "end", "confidence", "discovered").alias("span")
    ranked = F.struct(
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank"), span
    )
    spans = _group_spans_by_digest(
        _find_pii_spans(docs, settings), F.array_sort(F.collect_list(ranked))["span"]
    )
    found = docs.select("doc_id", text_digest().alias("digest")).join(
        spans, "digest", "left"
    )
    return found.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """The same rows and columns, with each span of :func:`find_personal_data` replaced by a tag like ``[EMAIL]``.

    Overlapping spans become the tag of the first, or of the shortest if they start together. Texts without
    a span, null ones too, stay as they are.
    """
    earlier = (
        Window.partitionBy("digest")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_pii_spans(docs, settings).withColumn(
        "hidden_to", F.coalesce(F.max("end").over(earlier), F.lit(0))
    )
    ordered = F.array_sort(
        F.collect_list(F.struct("start", "end", "kind", "hidden_to"))
    )
    digest = unique_column_name(docs, "digest")
    found = unique_column_name(docs, "spans")
    per_text = _group_spans_by_digest(spans, ordered).toDF(digest, found)
    key = unique_column_name(docs, "key")
    joined = docs.withColumn(key, text_digest()).join(
        per_text, F.col(key) == F.col(digest), "left"
    )
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(
        _replace_spans_with_tags(F.col("text"), F.col(found))
    )
    return joined.withColumn("text", text).drop(key, digest, found)


def discover_identifiers(
    docs: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """The candidate ``value`` rows of stored mentions that patterns vouch for, with ``kind`` and ``confidence``.

    An identifier is wrong only if all its patterns are, and has the kind of its most confident pattern.
    Identifiers are never lost and confidences never fall, so the steps come to an end. A step that adds no
    identifier need not be the last, as the confidences that it raises can make a further pattern trusted.
    """
    edges = materialize(_build_pattern_graph(docs, mentions, settings))
    found = edges.select(
        "value", F.col("seed_kind").alias("kind"), F.lit(0.0).alias("confidence")
    ).limit(0)
    candidates = edges.filter("seed_kind IS NULL").select("cue", "value")
    if candidates.isEmpty():
        return found

    size, total = 0, 0.0
    for _ in count() if settings.iterations is None else range(settings.iterations):
        vouched = join_aggregated(
            candidates, _find_trusted_patterns(edges, found, settings), ["cue"], "inner"
        )
        kind = F.max(F.struct("confidence", "kind"))["kind"].alias("kind")
        confidence = (1 - F.product(1 - F.col("confidence"))).alias("confidence")
        found = materialize(vouched.groupBy("value").agg(kind, confidence))
        last_size, last_total = size, total
        size, total = found.agg(
            F.count("*"), F.coalesce(F.sum("confidence"), F.lit(0.0))
        ).first()
        if size == last_size and total - last_total <= _CONVERGENCE_TOLERANCE:
            return found
    warnings.warn(
        f"iterations={settings.iterations} ended the search before it settled, so personal data may be missed.",
        stacklevel=2,
    )
    return found


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """An edge per ``cue`` and ``value`` beside it, for the cues that could come to be trusted.

    A cue's ``selectivity`` is the share of all its occurrences in the corpus that have an identifier beside
    them, which is low for an everyday word. Its ``fillers`` are how many different identifiers those are.

    Further occurrences can only lower that share. Once no cue is left that the seeds alone could make vouch for
    a candidate, nothing can ever be discovered, so the graph is empty and the rest need not be counted.
    """
    beside = mentions.select(
        F.explode("cues").alias("cue"), "value", "kind", "copies"
    ).groupBy("cue", "value")
    edges = materialize(
        beside.agg(F.min("kind").alias("seed_kind"), F.sum("copies").alias("mentions"))
    )
    totals = edges.groupBy("cue").agg(
        F.count("*").alias("fillers"),
        F.count("seed_kind").alias("seeds"),
        F.sum("mentions").alias("mentions"),
    )
    supported = totals.filter(F.col("fillers") > settings.min_support)
    cues = materialize(
        supported.withColumns(
            {"phrase": hash_cue_phrase(F.col("cue")), "selectivity": F.lit(1.0)}
        )
    )

    seeds = F.col("seeds")
    occurrences = IterationResults()
    may_begin = seeds.between(settings.min_support, F.col("fillers") - 1)
    may_begin &= _pattern_confidence(seeds, settings) >= settings.min_confidence
    for start, end in pairwise((0, *_PART_ENDS)):
        if cues.filter(may_begin).isEmpty():
            cues = cues.limit(0)
            break
        phrases = corpus_phrases(
            docs.filter(
                F.pmod(F.xxhash64("text"), F.lit(_PART_ENDS[-1])).between(
                    start, end - 1
                )
            )
        )
        if is_broadcastable(cues, row_bytes=8):
            phrases = phrases.join(
                F.broadcast(cues.select("phrase")), "phrase", "left_semi"
            )
        occurrences.add(phrases.groupBy("phrase").count())
        counted = cues.join(
            occurrences.read().groupBy("phrase").agg(F.sum("count").alias("count")),
            "phrase",
            "left",
        )
        rated = counted.withColumn(
            "selectivity", F.least(F.col("mentions") / F.col("count"), F.lit(1.0))
        )
        cues = materialize(
            rated.filter(F.col("selectivity") >= settings.min_confidence).drop("count")
        )
    return join_aggregated(
        edges, cues.select("cue", "fillers", "selectivity"), ["cue"], "inner"
    )


def _pattern_confidence(evidence: Column, settings: BootstrapSettings) -> Column:
    """A pattern's confidence, given the summed confidence of the known identifiers beside it."""
    doubt = settings.unknown_weight * (F.col("fillers") - evidence) + 1
    return F.col("selectivity") * evidence / (evidence + doubt)


def _find_trusted_patterns(
    edges: DataFrame, found: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Each ``cue`` that the seeds and the identifiers found so far support, with its main ``kind``."""
    weight = F.when(F.col("seed_kind").isNotNull(), 1.0).otherwise(F.col("confidence"))
    known = edges.join(found, "value", "left").withColumns(
        {"kind": F.coalesce("seed_kind", "kind"), "weight": weight}
    )
    pattern = ["cue", "fillers", "selectivity"]
    by_kind = known.filter("kind IS NOT NULL").groupBy(*pattern, "kind")
    kinds = by_kind.agg(F.sum("weight").alias("weight"), F.count("*").alias("support"))
    scored = kinds.groupBy(*pattern).agg(
        F.max(F.struct("weight", "kind"))["kind"].alias("kind"),
        F.sum("support").alias("support"),
        _pattern_confidence(F.sum("weight"), settings).alias("confidence"),
    )
    trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    return scored.filter(trusted).select("cue", "kind", "confidence")


def _find_pii_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """A stored row per span of each distinct text: the seeds, and discovered identifiers wherever they stand."""
    texts = docs.select("text")
    mentions = materialize(find_mentions(texts))
    seeds = mentions.filter("kind IS NOT NULL").withColumns(
        {"confidence": F.lit(1.0), "discovered": F.lit(False)}
    )
    found = discover_identifiers(texts, mentions, settings).withColumn(
        "discovered", F.lit(True)
    )
    spans = seeds.unionByName(
        mentions.filter("kind IS NULL").drop("kind").join(found, "value")
    )
    return materialize(spans.drop("value", "cues", "copies"))


def _group_spans_by_digest(spans: DataFrame, gathered: Column) -> DataFrame:
    """Each ``digest`` with its gathered ``spans``, ready for a join that a text with many copies cannot skew."""
    per_text = spans.groupBy("digest").agg(gathered.alias("spans"))
    return (
        F.broadcast(per_text)
        if is_broadcastable(spans, _SPAN_BYTES)
        else per_text.hint("rebalance")
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """The text around the ordered spans. It is cut into pages first, as finding a place in a string is linear."""

    def rewritten(pages: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _PAGE_CHARS).cast("int")
            last = F.floor(end / _PAGE_CHARS).cast("int")
            near = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
            return F.substring(
                near, (start % _PAGE_CHARS + 1).cast("int"), (end - start).cast("int")
            )

        def up_to_tag(span: Column) -> Column:
            tag = F.format_string("[%S]", span["kind"])
            return F.when(
                span["start"] >= span["hidden_to"],
                F.concat(between(span["hidden_to"], span["start"]), tag),
            )

        return F.array_join(F.transform(spans, up_to_tag), "")

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    rest = F.substr(text, (F.array_max(spans["end"]) + 1).cast("int"))
    return F.concat(F.transform(F.array(pages), rewritten)[0], rest)

"""Where texts hold identifiers, and the words around them. Only built-in functions are used.

Mentions of the four well-formed kinds, and secrets, are personal data in any case. Everything else that looks
like an identifier is a candidate, which its context may or may not show to be personal.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.llm.frames import text_digest

# The formats of the four kinds. Possessive repeats and look-behinds change no match, but keep the time
# linear and the stack flat on very long runs.
PII_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET = "secret"
PII_KINDS = (*PII_PATTERNS, SECRET)

# What secrets are assigned to, and the published forms of some access keys.
_SECRET_NAME = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']?\h*+[:=]\h*+"
_KEY_PREFIXES = {
    "AKIA": "[A-Z0-9]{16}",
    "ghp_": "[A-Za-z0-9]{30,}+",
    "sk_live_": "[A-Za-z0-9]{20,}+",
}
_ASSIGNMENT = rf"{_SECRET_NAME}[\"']?+"
# Without quotes, only a digit tells a secret from a word or a variable.
_SECRET_VALUE = r"(?<=[\"'])[^\s\"']{6,}+(?=[\"'])|(?=[A-Za-z_+/!#$%&*@-]*+[0-9])[\w+/=!#$%&*@-]{6,}+(?:\.[\w-]++)*+"
_SECRET = "|".join(
    [f"{_ASSIGNMENT}(?:{_SECRET_VALUE})", *map("".join, _KEY_PREFIXES.items())]
)

_OBFUSCATED_EMAIL = (
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
)
_IDENTIFIER = r"[+(]?(?=[A-Za-z._%+/-]*+[0-9@])@?\w++(?:(?:[.%+@/-]|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))\w++)*+"
CANDIDATE_PATTERN = rf"(?<![\w.%+/-])(?:{_OBFUSCATED_EMAIL}|{_IDENTIFIER})"
MIN_CANDIDATE_DIGITS = 5

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT_SIGN = r"@|[\[(]at[\])]"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_CONTEXT_CHARS = 80


def find_mentions(docs: DataFrame) -> DataFrame:
    """A row per identifier in each distinct text, which the corpus has in ``copies`` rows.

    ``kind`` is null for a candidate, and no candidate overlaps a mention with a kind. ``start`` and the
    exclusive ``end`` count code points. The ``cues`` are the word and the two words before the ``value``,
    and the two words after it, written like ``call me _``.
    """
    text = F.col("text")
    may_hold_secret = reduce(or_, map(text.contains, ["=", ":", *_KEY_PREFIXES]))
    needed = {
        "email": text.contains("@"),
        "phone": text.contains("+"),
        SECRET: may_hold_secret,
    }
    scans = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.when(needed.get(kind, F.lit(True)), _scan(text, pattern)).alias("found"),
        )
        for kind, pattern in (
            PII_PATTERNS | {SECRET: _SECRET, None: CANDIDATE_PATTERN}
        ).items()
    ]
    # The name that a secret is assigned to is no part of it, but its context.
    name = F.when(
        F.col("kind") == SECRET, F.regexp_extract("value", f"^{_ASSIGNMENT}", 0)
    ).otherwise("")
    found = (
        docs.filter(text.rlike(r"[0-9@\[(]") | may_hold_secret)
        .select(text_digest().alias("digest"), "text")
        .select("digest", F.inline(F.array(*scans)))
        .select("digest", "kind", F.posexplode("found").alias("place", "match"))
        .select("digest", "kind", "place", "match.*")
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "before": F.concat("before", name),
                "value": F.substr("value", F.length(name) + 1),
            }
        )
        .withColumns(
            {
                "skipped": F.length("before"),
                "cues": _extract_cues(F.col("before"), F.col("after")),
            }
        )
        .drop("before", "after")
    )
    distinct = (
        found.groupBy(*found.columns)
        .agg(F.count("*").alias("copies"))
        .repartition("digest")
    )
    end = F.sum(F.col("skipped") + F.length("value")).over(
        Window.partitionBy("digest", "kind").orderBy("place")
    )
    placed = distinct.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )
    mentions = _drop_overlapping_candidates(
        placed.filter(_is_valid_value(F.col("kind"), F.col("value")))
    )
    return mentions.select("digest", "kind", "start", "end", "value", "cues", "copies")


def corpus_phrases(docs: DataFrame) -> DataFrame:
    """A ``phrase`` hash for every word and every two neighbouring words of the texts."""
    words = docs.select(_words(F.col("text")).alias("one"))
    pairs = words.select(
        F.inline(F.arrays_zip("one", F.slice("one", 2, F.size("one")).alias("other")))
    )
    both = F.when(F.col("other").isNotNull(), F.xxhash64("one", "other"))
    return pairs.select(F.stack(F.lit(2), F.xxhash64("one"), both).alias("phrase"))


def hash_cue_phrase(cue: Column) -> Column:
    """The hash under which :func:`corpus_phrases` has the words of a cue."""
    words = F.array_remove(F.split(cue, " "), "_")
    return F.xxhash64(F.get(words, 0), F.get(words, 1))


def _scan(text: Column, pattern: str) -> Column:
    """Each leftmost match as ``value``, with the text from the match ``before`` and up to the match ``after``.

    A text without a match gives null, and is searched only once.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("value")

    def zipped(gaps: Column) -> Column:
        matches = F.arrays_zip(
            gaps.alias("before"), values, F.slice(gaps, 2, F.size(gaps)).alias("after")
        )
        return F.when(F.size(gaps) > 1, matches)

    # Passing the gaps in as a lambda's argument has the text split once.
    return F.transform(F.array(F.split(text, pattern)), zipped)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR), "")


def _extract_cues(before: Column, after: Column) -> Column:
    left = F.reverse(_words(F.right(before, F.lit(_CONTEXT_CHARS))))
    right = _words(F.left(after, F.lit(_CONTEXT_CHARS)))
    space = F.lit(" ")
    cues = (
        F.concat(F.get(left, 0), F.lit(" _")),
        F.concat(F.get(left, 1), space, F.get(left, 0), F.lit(" _")),
        F.concat(F.lit("_ "), F.get(right, 0), space, F.get(right, 1)),
    )
    return F.array_compact(F.array(*cues))


def _is_valid_value(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return (
        F.when(kind.isin("email", SECRET), True)
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise((F.length(digits) >= MIN_CANDIDATE_DIGITS) | value.rlike(_AT_SIGN))
    )


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.try_cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    in_text = Window.partitionBy("digest")
    has_kind = F.col("kind").isNotNull()
    last_end = F.max(F.when(has_kind, F.col("end"))).over(in_text.orderBy("start"))
    next_start = F.min(F.when(has_kind, F.col("start"))).over(
        in_text.orderBy(F.desc("start"))
    )
    covered = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return mentions.withColumn("covered", covered).filter(has_kind | ~F.col("covered"))

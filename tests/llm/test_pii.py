"""Tests for PII detection against reference regular expressions, and for pattern bootstrapping.

All addresses, numbers, names and secrets here are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from millplan.llm import jobs, pii
from millplan.llm.frames import BROADCAST_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_rows_with_ids,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, configured, to_records


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *" .-+@()\né\U0001f600a1",
    "a@b.cd",
    "10.0.0.1",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]

# Well-formed numbers seed a pattern that finds local numbers. Those seed a second pattern, which finds a third format.
BOOTSTRAP_TEXTS = [
    *(
        f"{generate_text(n, 5)}. Ring me on +44 20 7946 0{n:03d}, {generate_text(-n, 5)}"
        for n in range(1, 13)
    ),
    *(
        f"Please ring me on 555-01{n:02d}. {generate_text(n, 4)} Handset: 555-01{n:02d}"
        for n in range(8)
    ),
    "Handset: X77/9012 is mine, and I wrote X77/9012 down.",
    *(
        f"We met on +44 20 7946 1{n:03d} and on a boat and on a train and on and on"
        for n in range(6)
    ),
    "It was built on 20240101 and sold as lot 99887766.",
]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])
    ]


def get_spans(row, discovered):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["discovered"] == discovered
    ]


def test_detects_well_formed_spans_in_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    long_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "+1" + " (" * 100_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(FRAGMENTS, k=14)) for _ in range(600)),
        "a@b.cd_e@f.gh " * 3000,
    ]
    rows = make_rows_with_ids(texts)
    stress_rows = [*enumerate(long_texts, 5000), (6000, "a@b" + ".c" * 50_000)]
    records = to_records(pii.find_personal_data(documents(spark, rows + stress_rows)))
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    expected += [
        *((doc_id, []) for doc_id, _ in stress_rows[:-1]),
        (6000, [("email", 0, 100_003)]),
    ]
    assert_same_rows(
        [(row["doc_id"], get_spans(row, False)) for row in records], expected
    )


def test_bootstrapping_discovers_new_formats_over_multiple_iterations(spark):
    records = to_records(
        pii.find_personal_data(documents(spark, enumerate(BOOTSTRAP_TEXTS)))
    )
    discovered = [
        (kind, BOOTSTRAP_TEXTS[row["doc_id"]][start:end])
        for row in records
        for kind, start, end in get_spans(row, True)
    ]
    assert sorted(discovered) == sorted(
        [*(("phone", f"555-01{n:02d}") for n in range(8)), ("phone", "X77/9012")] * 2
    )


def test_redacts_identifiers_any_number_of_hops_from_a_seed(spark):
    levels = [[f"+44 20 7946 0{n:03d}" for n in range(20)]]
    levels += [[f"X{hop}/90{n:02d}" for n in range(20)] for hop in range(6)]
    cues = [f"my {word}" for word in "phone mobile handset pager fax line".split()]
    rows = list(
        enumerate(
            (cue, value)
            for cue, level, next_level in zip(cues, levels, levels[1:])
            for value in level + next_level
        )
    )
    redacted_df = pii.redact_personal_data(
        documents(spark, [(n, f"{cue} {value}") for n, (cue, value) in rows])
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(n, f"{cue} [PHONE]") for n, (cue, _) in rows],
    )


def test_bootstrapping_continues_while_confidence_increases(spark):
    # Iteration 2 finds no new values, but raises the confidence of the four shared numbers enough for "pager" to be accepted in iteration 3.
    texts = [
        f"phone {prefix}{n:02d}"
        for prefix in ("+44 20 7946 00", "555-01")
        for n in range(20)
    ]
    texts += [*(f"pager 555-01{n:02d}" for n in range(4)), "pager X77/9012"]
    redacted_df = pii.redact_personal_data(documents(spark, enumerate(texts)))
    assert_same_rows(
        redacted_df.select("text"), [("phone [PHONE]",)] * 40 + [("pager [PHONE]",)] * 5
    )


def reference_bootstrapping(pairs, settings):
    """Return the kind and confidence of each discovered value, given pairs of a cue word and a value or ordinary word."""
    seeds = {
        value: (reference_spans(value)[0][0], 1.0)
        for _, value in pairs
        if reference_spans(value)
    }
    tokens_by_cue, discovered = defaultdict(list), {}
    for cue, value in pairs:
        tokens_by_cue[cue].append(value)
    while True:
        votes_by_value = defaultdict(list)
        for tokens in tokens_by_cue.values():
            values, weights = {
                value for value in tokens if not value.isalpha()
            }, Counter()
            known = [
                (seeds | discovered)[value]
                for value in values
                if value in seeds or value in discovered
            ]
            for kind, weight in known:
                weights[kind] += weight
            selectivity = sum(value in values for value in tokens) / len(tokens)
            evidence = weights.total()
            confidence = (
                selectivity
                * evidence
                / (evidence + settings.unknown_weight * (len(values) - evidence) + 1)
            )
            if (
                len(known) >= settings.min_support
                and confidence >= settings.min_confidence
            ):
                for value in values - seeds.keys():
                    votes_by_value[value].append(
                        (
                            confidence,
                            max(weights, key=lambda kind: (weights[kind], kind)),
                        )
                    )
        previous = discovered
        discovered = {
            value: (max(votes)[1], 1 - math.prod(1 - score for score, _ in votes))
            for value, votes in votes_by_value.items()
        }
        if (
            len(discovered) == len(previous)
            and sum(discovered[value][1] - previous[value][1] for value in discovered)
            <= 1e-6
        ):
            return discovered


@pytest.mark.parametrize(
    ("seed", "settings"),
    [(0, pii.BootstrapSettings()), (1, pii.BootstrapSettings(0.61, 2, 0.4))],
)
def test_bootstrapping_matches_reference_on_random_pattern_graphs(
    spark, seed, settings
):
    rng, pairs = random.Random(seed), []
    for cue in range(60):
        templates = [
            rng.choice(["+44 20 7946 00{:02d}", "10.0.0.{}"]),
            "X7/90{:02d}",
            "word",
        ]
        sampled = rng.choices(
            templates,
            [rng.choice([0, 1, 6]), 2, rng.choice([0, 0, 0, 1])],
            k=rng.randint(3, 14),
        )
        pairs += [
            (
                f"{'cue' * (cue // 26)}{chr(97 + cue % 26)}",
                template.format(rng.randrange(70)),
            )
            for template in sampled
        ]
    discovered = reference_bootstrapping(pairs, settings)
    assert (
        20
        < len(discovered)
        < len({value for _, value in pairs if value.startswith("X")})
    )

    result_df = pii.find_personal_data(
        documents(spark, enumerate(map(" ".join, pairs))), settings
    )
    spans_df = (
        result_df.selectExpr("doc_id", "inline(spans)")
        .filter("discovered")
        .select("doc_id", "kind", "confidence")
    )
    expected = [
        (doc_id, *discovered[value])
        for doc_id, (_, value) in enumerate(pairs)
        if value in discovered
    ]
    assert_same_rows(spans_df, expected, 1e-6)


@pytest.mark.parametrize(("seeds", "parts"), [(2, 0), (9, 1)])
def test_phrase_counting_stops_early_when_no_pattern_can_qualify(
    spark, monkeypatch, seeds, parts
):
    texts = [
        *(f"the 10.0.0.{n}" for n in range(seeds)),
        "the X7/9000",
        *(f"the {generate_text(n, 9)}" for n in range(2000)),
    ]
    calls = []
    original_corpus_phrases = pii.corpus_phrases
    monkeypatch.setattr(
        pii,
        "corpus_phrases",
        lambda part: calls.append(part) or original_corpus_phrases(part),
    )
    result_df = pii.find_personal_data(documents(spark, enumerate(texts)))
    assert result_df.filter("size(spans) > 0").count() == seeds and len(calls) == parts


def test_redacts_secrets_but_not_mentions_of_secret_keywords(spark):
    expected = {
        'é token = "0123456789abcdef", then': 'é token = "[SECRET]", then',
        "DB_PASSWORD=hunter2hunter2. Next": "DB_PASSWORD=[SECRET]. Next",
        f"'api_key':{' ' * 500}'letters-only'": f"'api_key':{' ' * 500}'[SECRET]'",
        "Token: abc1234.def-5": "Token: [SECRET]",
        f"id AKIA{'X' * 16} and secret={'a1' * 100_000}": "id [SECRET] and secret=[SECRET]",
    }
    non_secrets = [
        "The secret: patience.",
        "token = next_token(tokens)",
        'password = ""',
        "pwd=" * 50_000,
    ]
    rows = make_rows_with_ids(
        expected := expected | {text: text for text in non_secrets}
    )
    redacted_df = pii.redact_personal_data(documents(spark, rows))
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, expected[text]) for doc_id, text in rows],
    )


def test_redaction_replaces_only_spans_with_broadcast_disabled(spark):
    filler = "é\U0001f600 " * 700
    expected = {
        text: text
        for text in [*EDGE_CASE_TEXTS, BOOTSTRAP_TEXTS[-1], BOOTSTRAP_TEXTS[20]]
    } | {
        "ann@mail.example": "[EMAIL]",
        f"{filler}10.0.0.1{filler}and 4111-1111-1111-1111.{filler}": f"{filler}[IP]{filler}and [CARD].{filler}",
        "to 10.0.0.1@host.example or me@10.0.0.2!": "to [IP] or [EMAIL]!",
        "Ring me on 555-0100": "Ring me on [PHONE]",
    }
    rows = make_rows_with_ids(expected)
    docs_df = documents(spark, [*rows, *enumerate(BOOTSTRAP_TEXTS, 100)])
    with configured(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with pytest.warns(UserWarning, match="personal data may be missed"):
            redacted_df = pii.redact_personal_data(
                docs_df, pii.BootstrapSettings(iterations=1)
            )
        assert redacted_df.columns == docs_df.columns
        actual_df = redacted_df.filter("doc_id IS NULL OR doc_id < 100").select(
            "doc_id", "text", "spans", "key"
        )
        assert_same_rows(
            actual_df,
            [(doc_id, expected[text], "spans", "key") for doc_id, text in rows],
        )


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).count() == 0


def test_spans_match_reference_on_sample_documents(spark, samples):
    expected = []
    for row in load_sample_rows(samples, "documents", "sf0.01"):
        spans = reference_spans(row["text"])
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', row["text"])
        ]
        serialised_base, serialised_all = (
            ",".join(":".join(map(str, span)) for span in span_list)
            for span_list in (spans, spans + secrets)
        )
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        digest = hashlib.sha256(serialised_base.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                serialised_all,
                len(secrets),
                0,
                len(spans + secrets),
            )
        )
    assert any(row[-3] for row in expected)
    assert_same_rows(jobs.personal_data_spans(spark, samples / "sf0.01"), expected)

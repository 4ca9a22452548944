"""Licence scans on rewritten licence texts. The copyright holders are made up for the test."""

import hashlib
import random
import re
import textwrap
from itertools import accumulate

from millplan.llm import jobs, licences
from millplan.llm.frames import BROADCAST_SETTING
from millplan.llm.licence_forms import CANONICAL_SPELLINGS, VARIABLE_PARTS
from millplan.llm.licence_texts import SHORT_LICENCE_TEXTS, load_full_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    table,
)
from tests.support import assert_same_rows, configured, to_records

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def reformat_licence(text):
    """Return the licence as a wrapped, upper-case comment with British spellings, bullets and a copyright line."""
    replacements = {
        "icense": "icence",
        "copyright holder": "copyright owner",
        " and ": " & ",
        "\n1. ": "\n* ",
    }
    for old, new in replacements.items():
        text = text.replace(old, new)
    lines = [
        line
        for paragraph in text.upper().split("\n\n")
        for line in textwrap.wrap(paragraph, 47)
    ]
    return "\r\n".join(
        f" // {line}"
        for line in ["Copyright (c) 2031 Acme, Inc.", "All rights reserved.", *lines]
    )


def test_detects_known_licences_regardless_of_formatting(spark):
    cases = [
        (reformat_licence(text), licence, [licence])
        for licence, text in SHORT_LICENCE_TEXTS.items()
    ] + [
        (
            f"The MIT License (MIT)\n\n© 2031 A. Body\n\n{SHORT_LICENCE_TEXTS['MIT']}",
            "MIT",
            ["MIT"],
        ),
        ("Copyright 2031 Acme. Licensed under the MIT licence.", "MIT", ["MIT"]),
        (SHORT_LICENCE_TEXTS["MIT"].replace("free of charge", "for a fee"), None, []),
        ("This is not released under the MIT License.", None, []),
        (
            f"{generate_text(0, 50_000)}\n# SPDX-License-Identifier: ISC\ncode\n\n{SHORT_LICENCE_TEXTS['MPL-2.0']}",
            None,
            ["ISC", "MPL-2.0"],
        ),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    result_df = licences.scan_licences(
        documents(spark, [*rows, *[(None, SHORT_LICENCE_TEXTS["MIT"])] * 2])
    )
    rows_by_id = {row["doc_id"]: row for row in to_records(result_df)}
    assert [
        (text, rows_by_id[doc_id]["licence"], rows_by_id[doc_id]["licences"])
        for doc_id, text in rows
    ] == cases
    assert rows_by_id[None] == rows_by_id[0] | {"doc_id": None, "n_rows": 2}
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def assert_scan_results(spark, cases):
    result_df = licences.scan_licences(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert_same_rows(
        result_df.drop("digest"),
        [(doc_id, *case[1:], 1) for doc_id, case in enumerate(cases)],
    )


def make_bsd_licence(holder):
    text = SHORT_LICENCE_TEXTS["BSD-3-Clause"].replace("the copyright holder", holder)
    return re.sub("THE COPYRIGHT HOLDERS? (AND|OR) CONTRIBUTORS", holder.upper(), text)


def test_matches_full_licence_texts_and_ignores_embedded_sample_notices(spark):
    texts = load_full_texts()
    assert {
        "Apache-2.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-2.1-only",
        "LGPL-3.0-only",
        "CC0-1.0",
    } <= texts.keys()
    variants = [
        (variant, licence)
        for licence, text in texts.items()
        for variant in (text, reformat_licence(text))
    ] + [
        (
            texts["Apache-2.0"].replace(
                "[yyyy] [name of copyright owner]", "Acme and friends"
            ),
            "Apache-2.0",
        ),
        (texts["Apache-2.0"].partition("APPENDIX")[0], "Apache-2.0"),
        (
            texts["GPL-2.0-only"].replace(
                "51 Franklin Street, Fifth Floor", "59 Temple Place"
            ),
            "GPL-2.0-only",
        ),
    ]
    cases = [(text, licence, [licence]) for text, licence in variants]
    cases += [
        (f"Read me.\n{text}\nThe end.", None, [licence]) for text, licence in variants
    ]
    assert_scan_results(
        spark,
        [
            *cases,
            (
                texts["LGPL-3.0-only"].replace("You may convey", "You may not convey"),
                None,
                [],
            ),
        ],
    )


def test_detects_licences_with_arbitrary_holders_and_surrounding_text(spark):
    names = ", ".join(f"Person Number{n}" for n in range(5000))
    bundle = [
        SHORT_LICENCE_TEXTS["MIT"],
        "Uses:",
        make_bsd_licence("Acme"),
        load_full_texts()["MPL-1.1"],
        "Licensed under CC BY 4.0.",
    ]
    cases = [
        (f"Copyright (c) 2031 {names}\n\n{SHORT_LICENCE_TEXTS['MIT']}", "MIT", ["MIT"]),
        (
            f"Copyright 2031 Acme\n\nAll rights reserved.\n\n{make_bsd_licence(names)}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            reformat_licence(
                make_bsd_licence("the Acme Research Institute of Elsewhere, Inc.")
            ),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            re.sub(
                "Neither.* may",
                "The name of the author may not",
                make_bsd_licence("Ann"),
            ),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (f"A tool that does things.\n\n{SHORT_LICENCE_TEXTS['MIT']}", None, ["MIT"]),
        ("\n".join(bundle * 3), None, ["BSD-3-Clause", "CC-BY-4.0", "MIT", "MPL-1.1"]),
        (
            f"All rights reserved.\n{load_full_texts()['MPL-1.1']}",
            None,
            ["LicenseRef-All-Rights-Reserved", "MPL-1.1"],
        ),
        (f"Read me.\n{SHORT_LICENCE_TEXTS['MIT'].replace('sell', 'lend')}", None, []),
        (
            f"{SHORT_LICENCE_TEXTS['MIT'][:60]}\n" * 5000 + "In no event shall " * 5000,
            None,
            [],
        ),
    ]
    assert_scan_results(spark, cases)


def reference_lines(text):
    text = text.lower()
    for variant, canonical in CANONICAL_SPELLINGS.items():
        text = text.replace(variant, canonical)
    lines, after_copyright, last_word = [], False, ""
    for line in text.split("\n"):
        is_copyright = re.match(
            r"[^\w©(]*(copyright *(©|\(c\)|[\d<\[{])|\(c\) *\d{4}|©)", line
        )
        is_excluded = is_copyright or after_copyright and "all rights reserved" in line
        after_copyright = is_copyright or after_copyright and not line.strip()
        lines.append("")
        for word in [] if is_excluded else line.split():
            alnum_word = "".join(filter(str.isalnum, word))
            is_version = re.fullmatch(r"version \d", f"{last_word} {alnum_word}")
            if is_version or not re.fullmatch(r"\(?(\d\d?|[a-h]|i+)[.)]", word):
                lines[-1] += alnum_word
            last_word = alnum_word or last_word
    text = re.sub("copyright(\n?)owner", r"copyright\1holder", "\n".join(lines))
    for prefix, suffix in (
        map("\n?".join, map(str.split, phrases)) for phrases in VARIABLE_PARTS
    ):
        head, *parts = re.split(f"({prefix})", text)
        for i in range(1, len(parts), 2):
            if (match := re.search(f"\n*{suffix}", parts[i])) and "\n\n" not in parts[
                i
            ][: match.start()].strip():
                parts[i] = "\n" + parts[i][match.start() :].lstrip()
        text = head + "".join(parts)
    return text.split("\n")


def reference_scan(text, catalogue):
    lines, detected = reference_lines(text), set()
    normalized = "".join(lines)
    offsets = list(accumulate(map(len, lines), initial=0))
    for licence_text in sorted(
        (
            candidate
            for candidate in catalogue
            if len(candidate) >= 128 and candidate in normalized
        ),
        key=len,
    )[::-1]:
        for start_line, offset in enumerate(offsets[:-1]):
            if offset + len(licence_text) in offsets:
                end_line = offsets.index(offset + len(licence_text))
                if "".join(lines[start_line:end_line]) == licence_text:
                    detected.add(catalogue[licence_text])
                    lines[start_line:end_line] = [""] * (end_line - start_line)
    detected |= {
        catalogue.get(part.replace("\n", ""))
        for part in lines + "\n".join(lines).split("\n\n")
    } - {None}
    return (
        hashlib.sha256(normalized.encode()).hexdigest(),
        catalogue.get(normalized),
        [catalogue[normalized]] if normalized in catalogue else sorted(detected),
    )


def test_random_documents_match_reference_implementation(spark):
    entries = sorted(licences.load_builtin_catalogue(spark).collect(), reverse=True)
    catalogue = {"".join(reference_lines(text)): licence for licence, text in entries}
    rng = random.Random(0)
    fragments = [
        *SHORT_LICENCE_TEXTS.values(),
        *load_full_texts().values(),
        *SAMPLE_NOTICES,
        make_bsd_licence("Acme"),
        generate_text(0, 30),
        "© Acme",
    ]

    def sample_fragment():
        text = rng.choice(fragments)
        return rng.choice(
            [
                text,
                text,
                reformat_licence(text),
                text.replace(" or ", " nor ", 1),
                text[: len(text) // 2],
            ]
        )

    texts = [
        rng.choice(["\n", "\n\n"]).join(
            sample_fragment() for _ in range(rng.randint(1, 4))
        )
        for _ in range(150)
    ]
    expected = [
        (doc_id, *reference_scan(text, catalogue), 1)
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        licences.scan_licences(documents(spark, enumerate(texts))), expected
    )


def test_custom_catalogue_too_large_to_broadcast(spark):
    catalogue_rows = [
        ("B", "Use it well."),
        ("A", "use it, WELL"),
        ("Blank", "?"),
        ("Null", None),
        (None, "nameless"),
    ]
    docs_df = documents(spark, enumerate(["Use it\nwell!", "", "nameless"]))
    with configured(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = licences.scan_licences(
            docs_df, table(spark, catalogue_rows, "licence string, text string")
        )
        assert_same_rows(
            result_df.select("doc_id", "licence"), [(0, "A"), (1, None), (2, None)]
        )


def test_empty_input(spark):
    assert licences.scan_licences(documents(spark, [])).count() == 0


def test_licence_scan_job_on_sample_data(spark, samples):
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for line, name in SAMPLE_NOTICES.items()
                if line in row["text"].split("\n")
            ),
        )
        for row in load_sample_rows(samples, "documents", "sf0.01")
    ]
    assert any(detected for _, detected in expected)
    assert_same_rows(
        jobs.licence_scan(spark, samples / "sf0.01").select("doc_id", "licences"),
        expected,
    )

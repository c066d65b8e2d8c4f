"""Test that license texts and notices are detected anywhere in a document and that pruning drops no matches."""

import random
import textwrap
from itertools import pairwise

from fenceline.llm import license_templates, queries
from fenceline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_rows

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_sample_notices_without_python_udfs_or_shuffle(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    scan_df = queries.license_scan(spark, sample_dir)
    expected = {
        doc_id: {name for notice, name in LICENSE_NOTICES.items() if notice in text}
        for doc_id, text in rows
    }
    assert {
        doc_id: set(names)
        for doc_id, names in collect_rows(scan_df, "doc_id", "licenses")
    } == expected
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange", "Join")
        if operator in get_executed_plan(scan_df)
    ]


def test_every_template_matches_itself(spark):
    names, texts = zip(*license_templates.standard_templates(), strict=True)
    assert collect_rows(
        scan_licenses(make_documents_df(spark, enumerate(texts))), "license", "dice"
    ) == [(name, 1.0) for name in names]


def test_detects_licenses_in_rewrapped_comments_and_long_text(spark):
    filler = generate_text(random.Random(0), 50_000)
    comment = textwrap.indent(
        textwrap.fill(license_templates.BSD_3_CLAUSE, 60), " * "
    ).replace("\n", "\r\n")
    # The copyright holders are fictional.
    cases = {
        f"/*\n{comment}\n */\nint main() {{ {filler[:2000]} }}": ["BSD-3-Clause"],
        f"MIT Licence\n\nCopyright (c) 2020 Jo Example\n\n{license_templates.MIT.upper()}": [
            "MIT"
        ],
        f"{filler}\n\n{license_templates.ISC}\n\n{filler}": ["ISC"],
        "Our notes. Released under the MIT licence. Have fun!\nAll rights reserved": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "She was released under the terms of her bail, and kept her driving license.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs_df = make_documents_df(
        spark,
        [(None, text, "stale", "kept") for text in [*cases, None]],
        licenses="string",
        matches="string",
    )
    expected = [(None, names, "kept") for names in [*cases.values(), []]]
    assert (
        collect_rows(scan_licenses(docs_df), "doc_id", "licenses", "matches")
        == expected
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()
    assert set(
        collect_rows(scan_licenses(docs_df, templates=[]), "license", "dice")
    ) == {(None, None)}


def test_detects_multi_sentence_licenses_within_single_line(spark):
    filler = generate_text(random.Random(0), 2000)
    license_texts = {
        "BSD-2-Clause": license_templates.BSD_2_CLAUSE,
        "BSD-3-Clause": license_templates.BSD_3_CLAUSE,
        "ISC": license_templates.ISC,
    }
    cases = []
    for name, text in license_texts.items():
        line = " ".join(text.split())
        reworded = line.replace("SOFTWARE", "TOOLKIT")
        pages = (
            f"{filler}. {line} {filler}",
            f"{filler} [{line}] {filler}",
            f"{filler}. {reworded} {filler}",
        )
        cases += [(page, [name], line in page) for page in pages]
    scan_df = scan_licenses(
        make_documents_df(spark, enumerate(page for page, _, _ in cases))
    )
    assert collect_rows(scan_df.selectExpr("licenses", "dice = 1")) == [
        (names, is_verbatim) for _, names, is_verbatim in cases
    ]


def test_best_match_agrees_with_brute_force(spark):
    rng = random.Random(0)
    templates = [
        (f"terms-{index:02}", generate_text(rng, rng.randint(2, 12), vocabulary=6))
        for index in range(40)
    ]
    texts = [
        f"{rng.choice(templates)[1][rng.randrange(4) :]} {generate_text(rng, rng.randrange(5), 9)}"
        for _ in range(500)
    ]

    def find_best_match(text):
        text_bigrams = set(pairwise(text.split()))
        template_bigrams = (
            (name, set(pairwise(template.split()))) for name, template in templates
        )
        negated_dice, name = min(
            (
                -2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams)),
                name,
            )
            for name, bigrams in template_bigrams
        )
        return (name, -negated_dice) if -negated_dice >= 0.8 else (None, None)

    actual = collect_rows(
        scan_licenses(make_documents_df(spark, enumerate(texts)), templates),
        "license",
        "dice",
    )
    assert_same_rows(actual, list(map(find_best_match, texts)), ordered=True)
    assert {None, 0.8, 1.0} < {dice for _, dice in actual}

"""Tests for licence detection on wordings unseen in training, unknown licences and ordinary prose."""

import re

import pytest

from flagfall.llm import queries
from flagfall.llm.licence_notices import NOTICE_TEMPLATES
from flagfall.llm.licences import fit_licence_model, scan_licences
from flagfall.plans.interactive import explain_text
from tests.compare import column_values, to_rows
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    generate_text,
    table,
    add_conflicting_columns,
)

# The copyright holders and the unknown licences are fictional.
UNSEEN_LICENCE_TEXTS = {
    "Copyright (c) 2031 Quay Mills Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "# This tool is released under the MIT License; see the file for details.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
    "The parser is licensed under the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "Our server is licensed under the GNU Affero General Public License.": ["AGPL"],
    "// The examples are licensed under the Apache License, Version 2.0, like the rest.": [
        "Apache"
    ],
    " * Redistribution and use in source and binary forms, with or without modification, are permitted.": [
        "BSD"
    ],
    "Photo licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    "Photo licensed under CC BY 4.0": ["CC-BY"],
    "Slides are licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": [
        "CC-BY-NC"
    ],
    "Licensed under the Harbour Community License, edition 7.": ["unknown"],
    "Released under the Lighthouse license.": ["unknown"],
    "SPDX-License-Identifier: Quay-1.1": ["unknown"],
    "The general public is free to use the new version of the bridge.": [],
    "Wir fahren mit dem Rad, und sie kommt mit.": [],
    "All tables were reserved, so we sat under the trees.": [],
    "It scored 4.0 in version 2 and 3.0 in version 3.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        add_conflicting_columns(
            table(spark, [(n, generate_text(n)) for n in range(300)] + [(None, None)]),
            "lot",
        )
    )


def detect_licence_families(spark, model, texts, **options) -> dict:
    return dict(
        to_rows(
            scan_licences(table(spark, enumerate(texts)), model, **options).select(
                "text", "licences"
            )
        )
    )


def test_classifies_every_notice_template(spark, model):
    expected = {
        text: [family] for family, texts in NOTICE_TEMPLATES.items() for text in texts
    }
    assert detect_licence_families(spark, model, expected) == expected


def test_classifies_unseen_wordings(spark, model):
    assert (
        detect_licence_families(spark, model, UNSEEN_LICENCE_TEXTS)
        == UNSEEN_LICENCE_TEXTS
    )


def test_prediction_below_template_similarity_threshold_is_unknown(spark, model):
    docs = table(
        spark, [(1, "Licensed under the GNU General Public License, version 3.")]
    )
    [[finding]] = column_values(
        scan_licences(docs, model, min_similarity=0.9), "findings"
    )
    assert (finding["predicted"], finding["family"]) == ("GPL", "unknown")
    assert finding["probability"] > 0.5 and finding["similarity"] == 6 / 7


def test_detects_wrapped_notices_with_blank_line_paragraph_delimiter(spark, model):
    text = "Intro.\n\n" + NOTICE_TEMPLATES["MIT"][2].replace(" ", "\n")
    assert detect_licence_families(
        spark, model, [text], paragraph_break=r"\n\s*\n"
    ) == {text: ["MIT"]}


def test_handles_edge_case_rows(spark, model):
    long_text = "\n".join(
        [
            "All rights reserved.",
            generate_text(1, 100_000),
            "Released under the MIT License.",
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        *[(None, "Licensed under CC BY-ND 4.0.")] * 2,
        (4, long_text),
    ]
    docs = add_conflicting_columns(table(spark, rows), "licences", "findings")

    scanned = scan_licences(docs, model)

    assert scanned.columns == docs.columns
    assert column_values(scanned, "licences") == [
        [],
        [],
        [],
        ["CC-BY-ND"],
        ["CC-BY-ND"],
        ["MIT", "proprietary"],
    ]
    assert [
        finding["paragraph"] for finding in column_values(scanned, "findings")[-1]
    ] == [0, long_text.count("\n")]


def test_fits_model_on_empty_corpus(spark):
    empty_docs = table(spark, [])
    model = fit_licence_model(empty_docs)
    assert to_rows(scan_licences(empty_docs, model)) == []
    expected = {"All rights reserved.": ["proprietary"], generate_text(1): []}
    assert detect_licence_families(spark, model, expected) == expected


def test_query_finds_expected_licences_without_python_udfs_or_shuffle(spark, large_dir):
    families = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT Lic": "MIT",
        "reserved": "proprietary",
    }
    docs = to_rows(
        spark.read.parquet(f"{large_dir}/documents.parquet").select("doc_id", "text")
    )
    result = queries.licence_findings(spark, large_dir)

    expected = {
        doc_id: sorted(
            {families[keyword] for keyword in re.findall("|".join(families), text)}
        )
        for doc_id, text in docs
    }
    assert dict(to_rows(result.select("doc_id", "licences"))) == expected
    assert_no_python_udfs_or_cross_joins(result)
    assert "Exchange" not in explain_text(result, "simple")

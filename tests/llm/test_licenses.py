"""Test the license classifier on held-out examples."""

import pytest

from marketframe.llm.licenses import scan_licenses, train_license_classifier
from marketframe.llm.licenses.notices import LICENSE_FAMILIES
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic notices and sentences, none of which appears in the training data.
HELD_OUT_EXAMPLES = {
    "This little tool is released under the MIT License, so enjoy it.": "MIT",
    "# Copyright 2031 Example Ltd.\n# Licensed under the Apache\n# License, Version 2.0.": "Apache",
    "Photos licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Text licensed under CC BY-SA 4.0; more terms may apply.": "CC-BY-SA",
    "Our data is published under CC BY 4.0.": "CC-BY",
    "THE GAME IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.": "GPL",
    "The library is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2031 Example Ltd. All rights reserved.": "proprietary",
    "Licensed under the Example Community License.": "unknown",
    "She studied at MIT and lost her driving license.": "unknown",
    "The Apache helicopter was shown to the general public.": "unknown",
    "He reserved all the seats.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    """A classifier trained on a corpus with many notices, which it must not learn as "unknown"."""
    texts = [random_text(seed, 30) for seed in range(300)] + [
        "Released under the MIT License."
    ] * 300
    return train_license_classifier(documents(spark, [*texts, None, ""]))


def test_classifies_held_out_examples(spark, classifier):
    result = collect_by_id(
        scan_licenses(documents(spark, HELD_OUT_EXAMPLES), classifier)
    )
    assert {
        text: result[doc_id].license for doc_id, text in enumerate(HELD_OUT_EXAMPLES)
    } == HELD_OUT_EXAMPLES


def test_every_template_is_confirmed_as_its_own_family(spark, classifier):
    expected = {
        text: name
        for name, family in LICENSE_FAMILIES.items()
        for text in family.templates()
    }
    result = collect_by_id(scan_licenses(documents(spark, expected), classifier))
    assert {
        text: result[doc_id].license for doc_id, text in enumerate(expected)
    } == expected


def test_locates_notices_anywhere_in_long_text(spark, classifier):
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    text = (
        f"{random_text(0, 50_000)}.\n{notices[0]}\n{random_text(1, 9)}.\n{notices[1]}"
    )
    rows = [(0, None), (None, ""), (1, text), (1, text)]
    result = scan_licenses(
        with_clashing_columns(documents(spark, rows)), classifier
    ).collect()
    assert result[:2] == [(0, "unknown", [], []), (None, "unknown", [], [])]
    assert [text[notice.start : notice.end] for notice in result[2].notices] == notices
    assert result[2].licenses == ["CC-BY-NC", "MIT"] and result[2] == result[3]


def test_prediction_without_template_match_is_unconfirmed(spark, classifier):
    docs = documents(
        spark, ["Redistribution and use in source and binary forms, with or without"]
    )
    row = scan_licenses(docs, classifier).first()
    assert row.license == "unknown"
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("BSD", False)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert scan_licenses(empty_docs, train_license_classifier(empty_docs)).isEmpty()

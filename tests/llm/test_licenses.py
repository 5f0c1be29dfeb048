"""Tests for license scanning: example notices, and the keyword prefilter against a full scan."""

from __future__ import annotations

import re

import pytest

from spectadeck.llm.license_rules import RULES
from spectadeck.llm.licenses import Detection, scan_licenses, suppress_contained
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    lower,
    generate_text,
    add_edge_case_rows,
)

_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "GNU Lesser General Public Licence": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "CC BY, and elsewhere CC\nBY-ND": ["cc-by", "cc-by-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "BSD 3-Clause License. All rights reserved.": [
        "all-rights-reserved",
        "bsd-3-clause",
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Please submit license plates, said the Apache pilot mit Nachdruck": [],
    "gnu general public licenseé": [],
    "Sie kommt mit. Licensed under GPLv2+": ["gpl-2.0"],
}


@pytest.fixture(scope="module")
def texts():
    embedded = [
        f"{generate_text(n, 120)} {notice} {generate_text(-n, 120)}"
        for n, notice in enumerate(_NOTICES)
    ]
    return dict(
        enumerate(
            [*_NOTICES, *embedded, " ".join(_NOTICES), " ".join(embedded), "cc", "by"]
        )
    )


@pytest.fixture(scope="module")
def scanned(spark, texts):
    return collect_by_doc_id(scan_licenses(documents(spark, texts)))


def test_selects_most_specific_license_label(scanned):
    for doc_id, labels in enumerate([*_NOTICES.values()] * 2):
        assert scanned[doc_id]["licenses"] == labels
        assert (0 < scanned[doc_id]["score"] <= 1) == bool(labels)


def test_keyword_prefilter_has_no_false_negatives(scanned, texts):
    for doc_id, text in texts.items():
        normalized = " ".join(
            ["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), ""]
        )
        expected = {
            (rule_index, normalized.count(" ", 0, match.start()))
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        }
        actual = {
            (detection["rule"], detection["first_word"])
            for detection in scanned[doc_id]["detections"]
        }
        assert (actual, scanned[doc_id]["n_words"]) == (
            expected,
            normalized.count(" ") - 1,
        )


def test_suppression_requires_equal_or_higher_priority():
    detections = [
        Detection("vague and wide", 9, 0, 20, 0.4),
        Detection("exact", 1, 2, 8, 0.9),
        Detection("same words, later rule", 2, 2, 8, 0.9),
        Detection("inside", 5, 3, 8, 0.7),
        Detection("only overlapping", 6, 6, 9, 0.7),
    ]
    suppressed = [
        detection.label
        for detection in suppress_contained(detections)
        if detection.suppressed
    ]
    assert suppressed == ["same words, later rule", "inside"]


def test_edge_case_rows_are_scanned_independently(spark):
    docs = add_edge_case_rows(documents(spark, make_edge_case_texts()))
    assert collect_sorted(scan_licenses(docs), "doc_id", "score") == collect_sorted(
        docs.selectExpr("doc_id", "0")
    )
    assert collect_sorted(scan_licenses(documents(spark, {}))) == []

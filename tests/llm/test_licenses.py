"""Test license detection with synthetic notices based on the public license texts."""

import random
import re
from pathlib import Path

import pytest
import regex

from modelkeel.llm import queries
from modelkeel.llm.license_rules import (
    COMMON_LICENSES,
    LONE_RESERVATION,
    RESERVATION,
    UNKNOWN_GRANT,
)
from modelkeel.llm.licenses import with_licenses
from modelkeel.plans.tables import load
from tests.llm.support import generate_prose
from tests.support import assert_rows, data_folder

BSD_PREAMBLE = """# Copyright (c) 2020 Example Ltd. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = "# 1. Redistributions of source code must retain the above\n#    copyright notice.\n"
BSD_BINARY_CLAUSE = (
    "# 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "# 3. No name may be used to endorse or promote products derived from this software.\n"
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of
the License, or (at your option) any later version."""

COPYRIGHT_NOTICE = "Copyright (c) Example Corp. All rights reserved."
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at example.org.

Unless agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS."""
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

Everyone is permitted to copy and distribute verbatim copies of this license document.
"The Program" refers to any work licensed under this License. Attach this notice.\n\n{GPL}"""

NOTICES = {
    f"{COPYRIGHT_NOTICE} Licensed under the MIT License.": ["MIT"],
    f"// {COPYRIGHT_NOTICE}\n// {COPYRIGHT_NOTICE}\n// SPDX-License-Identifier: Apache-2.0": [
        "Apache-2.0"
    ],
    f"# SPDX-License-Identifier: GPL-2.0+\n# {COPYRIGHT_NOTICE}": ["GPL-2.0-or-later"],
    f"{COPYRIGHT_NOTICE} {generate_prose(1, 90)} Licensed under the MIT License.": [
        "All-Rights-Reserved",
        "MIT",
    ],
    f"{COPYRIGHT_NOTICE}\n{APACHE}": ["Apache-2.0"],
    GPL_TEXT: ["GPL-3.0-only"],
    "SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND ISC": [
        "GPL-2.0-only",
        "ISC",
        "MIT",
    ],
    "The Foundation licenses this file to You under the Apache License 2.0.": [
        "Apache-2.0"
    ],
    f"// {COPYRIGHT_NOTICE}\n// Use of this source code is governed by a BSD-style license.": [
        "BSD"
    ],
    "This cannot be distributed under the MIT License.": [],
    "This isn't licensed under the MIT License.": [],
    "It wasn’t released under the MIT License.": [],
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_PREAMBLE
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ["All-Rights-Reserved", "Unknown"],
    GPL: ["GPL-3.0-or-later"],
    "Distributed under the GNU Lesser General Public Licence, version 2.1.": [
        "LGPL-2.1-only"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "Released under GPLv2": ["GPL-2.0-only"],
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
    "Name: example\nLicense: MIT": ["MIT"],
    "RELEASED  UNDER THE\nMIT LICENCE!": ["MIT"],
    "Licensed under CC BY 4.0.": ["CC-BY"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
    "Available under a Creative Commons Attribution-NonCommercial license.": [
        "CC-BY-NC"
    ],
    "Licensed under the Frobnitz Terms.": ["Unknown"],
    "This is not released under the MIT License.": [],
    "We compared the MIT License with the Apache License, Version 2.0.": [],
    "The book was published under a pen name by a student at MIT.": [],
    "A driving licence is available under certain conditions.": [],
}


def test_detects_notices_and_ignores_mentions(corpus):
    rows = with_licenses(corpus(NOTICES)).collect()
    assert {row.text: row.licenses for row in rows} == NOTICES


@pytest.mark.parametrize(
    ("file", "name", "category"),
    [
        ("Apache-2.0", "Apache-2.0", "permissive"),
        ("GPL-2", "GPL-2.0-only", "copyleft"),
        ("GPL-3", "GPL-3.0-only", "copyleft"),
        ("LGPL-2.1", "LGPL-2.1-only", "weak_copyleft"),
        ("LGPL-3", "LGPL-3.0-only", "weak_copyleft"),
        ("MPL-2.0", "MPL-2.0", "weak_copyleft"),
    ],
)
def test_full_license_text_matches_only_that_license(corpus, file, name, category):
    path = Path("/usr/share/common-licenses") / file
    if not path.exists():
        pytest.skip("This system has no copies of the common licences.")
    row = with_licenses(corpus([path.read_text("utf-8")])).first()
    assert (row.licenses, row.license_category) == (
        [name],
        category,
    ), row.license_sentences


def reference_licenses(sentences):
    """Match license rules directly against sentence labels, without converting either to a regex."""
    evidence = []
    for sentence_idx, sentence in enumerate(sentences):
        lowered = sentence.lower().replace("licence", "license")
        normalized = " ".join(re.findall(r"(?:[a-z0-9]|(?<=\d)\.(?=\d))+", lowered))
        matches = {
            label: regex.search(p, normalized)
            for label, p in COMMON_LICENSES.sentences.items()
        }
        known = sorted(
            (match.start(), label) for label, match in matches.items() if match
        )
        fallback = (
            [(0, UNKNOWN_GRANT)]
            if regex.search(COMMON_LICENSES.grant, normalized)
            else []
        )
        evidence += [(sentence_idx, label) for _, label in known or fallback]
    labels, licenses = [], set()
    for i, (sentence_idx, label) in enumerate(evidence):
        gaps = [
            abs(other_idx - sentence_idx)
            for j, (other_idx, _) in enumerate(evidence)
            if j != i
        ]
        label = (
            LONE_RESERVATION
            if label == RESERVATION and min(gaps, default=0) > 3
            else label
        )
        labels += [] if labels[-1:] == [label] == [RESERVATION] else [label]
    for rule in COMMON_LICENSES.rules:
        for start in range(len(labels)):
            end = start
            for step in rule.sentences.split():
                allowed = step.rstrip("?*").split("|")
                step_start = end
                while (
                    labels[end:]
                    and labels[end] in allowed
                    and (end == step_start or step[-1] == "*")
                ):
                    end += 1
                if end == step_start and step[-1] not in "?*":
                    break
            else:
                labels[start:end] = [None] * (end - start)
                licenses.add(rule.license)
    return sorted(licenses)


def test_shuffled_sentences_match_reference(corpus):
    rng = random.Random(0)
    sentences = (
        sentence
        for text in NOTICES
        for sentence in re.split(r"[.!]\s|\n#?\n", f"{text} ")
    )
    pool = sorted(
        {
            " ".join(sentence.split())
            for sentence in sentences
            if not re.search("['’+]", sentence)
        }
    )
    pool = [s for s in pool if s and not s.endswith(" v")] + ["All rights reserved"] * 9
    texts = [". ".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(1500)]
    for row in with_licenses(corpus(texts)).collect():
        assert row.licenses == reference_licenses(row.text.split(". ")), row.text


def test_reports_strictest_category_and_evidence_for_distant_licenses(corpus):
    text = f"Released under the MIT License. {generate_prose(1, 90_000)} Licensed under CC BY-NC 4.0."
    row = with_licenses(corpus([text])).first()
    assert (row.licenses, row.license_category) == (
        ["CC-BY-NC", "MIT"],
        "non_commercial",
    )
    assert row.license_sentences == [(0, "mit_grant"), (10_001, "cc_by_nc_grant")]


def test_edge_case_rows_have_no_license(odd_corpus):
    result_df = with_licenses(odd_corpus).select(
        "licenses", "license_category", "license_sentences"
    )
    assert_rows(result_df, [([], None, [])] * 10)


def test_rules_reference_exactly_the_defined_sentence_labels():
    referenced = {
        label
        for rule in COMMON_LICENSES.rules
        for label in re.findall(r"\w+", rule.sentences)
    }
    assert referenced == {*COMMON_LICENSES.sentences, UNKNOWN_GRANT, LONE_RESERVATION}


def test_query_detects_exactly_the_expected_licenses(spark):
    notice_by_license = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC": "Licensed under CC BY-NC",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT",
    }
    data_dir = data_folder("sf0.01")
    expected = [
        (
            row.doc_id,
            [name for name, notice in notice_by_license.items() if notice in row.text],
        )
        for row in load(spark, data_dir, "documents").collect()
    ]
    assert_rows(
        queries.document_licenses(spark, data_dir).select("doc_id", "licenses"),
        expected,
    )

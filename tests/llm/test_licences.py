import re

import pytest

from quaymart.llm.licence_notices import build_templates
from quaymart.llm.licences import LicenceScanner
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic licence notices and negative examples, worded differently from the classifier's training data.
HELD_OUT_CASES = {
    "This project is licensed under the MIT License - see the file for details.": [
        "MIT"
    ],
    "Copyright (c) 1999 Example Press. ALL RIGHTS RESERVED": ["proprietary"],
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License')": ["Apache"],
    "The photos are released under CC BY-SA 4.0, unless noted.": ["CC-BY-SA"],
    "Text licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Our data is licensed under CC BY 4.0": ["CC-BY"],
    "The tool is distributed under the terms of the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "It is licensed under the GNU General Public License, version 3.\nAll rights reserved.": [
        "GPL",
        "proprietary",
    ],
    "She lost her fishing license under the bridge.": [],
    "An Apache elder spoke to the general public at MIT.": [],
    "All tables are reserved.\n\nRights come with duties.": [],
}


@pytest.fixture(scope="module")
def scanner(spark):
    notice = "Released under the MIT License."
    rows = [
        (
            seed,
            (
                notice
                if seed % 3 == 0
                else f"{generate_prose(seed, 30)} of the work in all"
            ),
        )
        for seed in range(300)
    ]
    return LicenceScanner(documents(spark, [*rows, (None, None), (300, "")]))


def licences_by_text(spark, scanner, texts):
    texts = list(texts)
    return {
        texts[row.doc_id]: row.licences
        for row in scanner.scan(documents(spark, enumerate(texts))).collect()
    }


def test_classifies_held_out_notices_without_false_positives(spark, scanner):
    assert licences_by_text(spark, scanner, HELD_OUT_CASES) == HELD_OUT_CASES


def test_detects_every_template_embedded_in_paragraph(spark, scanner):
    expected = {
        f"{generate_prose(1, 40)} {text} {generate_prose(2, 40)}": [family]
        for family, text in build_templates()
    }
    assert licences_by_text(spark, scanner, expected) == expected


def test_prediction_without_template_match_is_unconfirmed(spark, scanner):
    (row,) = scanner.scan(
        documents(spark, [(1, "First.\nSome say GNU Affero General Public License")])
    ).collect()
    (finding,) = row.findings
    assert (row.licences, finding.paragraph, finding.family, finding.confirmed) == (
        [],
        1,
        "AGPL",
        False,
    )


def test_edge_case_rows_are_classified_independently(spark, scanner):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (3, "none"),
        (None, f"{generate_prose(0, 100_000)} {notice}"),
    ]
    result_rows = scanner.scan(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_multiset(
        (row.doc_id, *row.licences) for row in result_rows
    ) == to_multiset(
        [
            (1,),
            (2,),
            (3, "proprietary"),
            (3, "proprietary"),
            (3,),
            (None, "proprietary"),
        ]
    )


def test_scan_plan_has_no_python_udfs(spark, scanner):
    plan = (
        scanner.paragraphs(documents(spark, [(1, "text")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|UDF", plan)


def test_empty_input_returns_no_licences(spark):
    docs = documents(spark, [])
    assert LicenceScanner(docs).scan(docs).collect() == []

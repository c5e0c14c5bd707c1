"""Tests for detecting licence texts and notices regardless of formatting. Copyright holders are fictional."""

import re
import textwrap

from paysieve.llm.licence_texts import FULL_TEXTS, MIT
from paysieve.llm.licences import find_licences, scan_licences
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows_equal, get_physical_plan, table


def test_matching_ignores_formatting_but_not_wording(spark):
    commented = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence").upper(), 50), " * "
    )
    bulleted = re.sub(r"(?m)^\d\.", "-", FULL_TEXTS["BSD-3-Clause"]).replace(
        "COPYRIGHT HOLDER", "COPYRIGHT\nOWNER"
    )
    cases = [
        (f"MIT License\r\n\r\nCopyright (c) 2031 Example Ltd\r\n{MIT}", "MIT", True),
        (f"/*\n * © Someone\n{commented}\n */", "MIT", True),
        (
            f"Copyright 1999 Nobody\nAll rights reserved.\n{bulleted}",
            "BSD-3-Clause,LicenseRef-Reserved",
            True,
        ),
        (FULL_TEXTS["BSD-2-Clause"].replace(" and ", " & "), "BSD-2-Clause", True),
        (
            f"{generate_text(1, 50)}\nlicenced under cc by-sa 4.0\n// SPDX-License-Identifier: ISC",
            "CC-BY-SA-4.0,ISC",
            False,
        ),
        (
            f"{generate_text(2, 50)}\n\nThis work is licensed under\nthe GPL v3.\n\n{generate_text(3, 9)}",
            "GPL-3.0",
            False,
        ),
        (MIT.replace("without restriction", "for good only"), None, False),
        ("This work is not licensed under the MIT License.", None, False),
    ]
    actual = scan_licences(
        table(
            spark,
            [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)],
            DOCUMENT_SCHEMA,
        )
    )
    assert_rows_equal(
        actual.drop("has_license"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_detects_multi_paragraph_licence_in_longer_text(spark):
    def format_header(text: str) -> str:
        return textwrap.indent(
            f"Copyright (c) 2031 Example Ltd\n{text}", "# ", lambda line: True
        )

    cases = [
        (f"{format_header(MIT)}\n{generate_text(1, 40)}", "MIT"),
        (
            f"{generate_text(2, 9)}\n{FULL_TEXTS['BSD-3-Clause']}\n{FULL_TEXTS['ISC']}\n{generate_text(3, 9)}",
            "BSD-3-Clause,ISC",
        ),
        (
            f"{format_header(FULL_TEXTS['BSD-2-Clause'].replace('\n\n2.', '\n2.'))}\n{generate_text(4, 9)}",
            "BSD-2-Clause",
        ),
        (
            f"{format_header(MIT.replace('WITHOUT WARRANTY', 'WITH ALL WARRANTY'))}\n{generate_text(5, 40)}",
            None,
        ),
        (f"{generate_text(6, 9)}\n{MIT * 500}", "MIT"),
    ]
    actual = scan_licences(
        table(
            spark,
            [(doc_id, text) for doc_id, (text, _) in enumerate(cases)],
            DOCUMENT_SCHEMA,
        )
    )
    assert_rows_equal(
        actual.drop("has_license"),
        [(doc_id, licences, False) for doc_id, (_, licences) in enumerate(cases)],
    )


def test_joins_custom_catalogue_without_python_udfs(spark):
    catalogue = [
        ("B", "Use it freely."),
        ("A", "use it, freely"),
        ("C", "..."),
        (None, "other"),
        ("D", None),
    ]
    docs = table(
        spark, [(1, "USE IT FREELY!"), (2, "?"), (3, "other")], DOCUMENT_SCHEMA
    )
    matches = find_licences(
        docs, table(spark, catalogue, "license string, text string")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches)
    )
    assert_rows_equal(
        matches.select("doc_id", "license", "whole_text"), [(1, "A", True)]
    )

"""Test license detection on synthetic file trees."""

import math
import re
import textwrap
from collections import Counter

import pytest

from crustline.llm import license_templates as texts
from crustline.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.support import CROSS_JOIN_PATTERN, PYTHON_OPERATOR_PATTERN, generate_text
from tests.support import assert_same_rows, create_df, physical_plan

FILE_SCHEMA = "path string, text string"
BSD_3 = texts.BSD_TEXT.format(third_clause=texts.BSD_THIRD_CLAUSE)
GPL_2 = texts.GNU_HEADER.format(kind="General", version="2")
TRAILING_LICENSE_LINE = "\nLicensed under CC BY-NC 4.0."
COPYRIGHT_HEADER = "Copyright (c) 2020 The Lantern Makers\nAll rights reserved.\n\n"


def comment_out(text: str) -> str:
    return textwrap.indent(text, "# ", lambda line: True) + "\n\n"


# Each case is (path, text, expected license, expected origin, expected license_path).
FILE_TREE_CASES = [
    (
        "a/LICENSE",
        COPYRIGHT_HEADER + textwrap.fill(texts.MIT_TEXT, 50),
        "MIT",
        "license_file",
        "a/LICENSE",
    ),
    ("a/x.py", generate_text(1), "MIT", "inherited", "a/LICENSE"),
    ("a/x.py", generate_text(1), "MIT", "inherited", "a/LICENSE"),
    ("/a//b/./c/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/license.py", "", "MIT", "inherited", "a/LICENSE"),
    (
        "a/own.py",
        comment_out(GPL_2) + generate_text(2),
        "GPL-2.0",
        "header",
        "a/own.py",
    ),
    (
        "a/bsd.py",
        comment_out(COPYRIGHT_HEADER + BSD_3) + generate_text(3),
        "BSD-3-Clause",
        "header",
        "a/bsd.py",
    ),
    (
        "a/end",
        generate_text(4, 30_000) + TRAILING_LICENSE_LINE,
        "CC-BY-NC-4.0",
        "header",
        "a/end",
    ),
    ("a/closed", COPYRIGHT_HEADER, texts.RIGHTS_RESERVED, "header", "a/closed"),
    ("a/v/COPYING", texts.ISC_TEXT, "ISC", "license_file", "a/v/COPYING"),
    ("a/v/LICENSE.md", texts.ISC_TEXT, "ISC", "license_file", "a/v/LICENSE.md"),
    (
        "a/v/w/y.c",
        "She lost the license under the seat.",
        "ISC",
        "inherited",
        "a/v/COPYING",
    ),
    ("a/vv/z.c", generate_text(5), "MIT", "inherited", "a/LICENSE"),
    ("a/u/LICENSE", None, UNKNOWN_LICENSE, "license_file", "a/u/LICENSE"),
    ("a/u/z.c", generate_text(6), UNKNOWN_LICENSE, "inherited", "a/u/LICENSE"),
    ("b/alone.txt", generate_text(7), None, None, None),
    (None, "// SPDX-License-Identifier: Apache-2.0", "Apache-2.0", "header", None),
    (None, None, None, None, None),
]


def test_resolves_headers_license_files_and_inheritance_without_python_udfs(
    spark, recorded_plans
):
    rows = [
        (path, text, "kept", "kept", "replaced") for path, text, *_ in FILE_TREE_CASES
    ]
    files_df = create_df(
        spark, f"{FILE_SCHEMA}, content string, directory string, license string", rows
    )
    result_df = scan_licenses(files_df)
    assert_same_rows(
        result_df.select(
            "path", "license", "origin", "license_path", "content", "directory"
        ),
        [(path, *expected, "kept", "kept") for path, _, *expected in FILE_TREE_CASES],
    )
    plans = "".join([*recorded_plans, physical_plan(result_df)])
    assert not PYTHON_OPERATOR_PATTERN.search(plans) and not CROSS_JOIN_PATTERN.search(
        plans
    )


def test_detects_embedded_notices_and_distinguishes_license_variants(spark):
    code = generate_text(8, 300)
    notices = {
        "// Copyright (c) Quillfeather Works. Licensed under the MIT License.": "MIT",
        "Licensed under the MIT License. See the project root for further information.": "MIT",
        f"{comment_out(texts.MIT_TEXT).rstrip()}\n{code}": "MIT",
        "# Copyright 2021 Quillfeather Holdings Ltd. All rights reserved.": texts.RIGHTS_RESERVED,
        f"{code} Released under the CC BY-SA 4.0. {code}": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
        "// SPDX-License-Identifier: BSD-4-Clause": "BSD-4-Clause",
        "// SPDX-License-Identifier: Zlib": "Zlib",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": "CC-BY-NC-SA-3.0",
        "We compared the MIT License with several others before choosing none of them.": None,
        "import zlib": None,
        "# spdx\n" * 50_000: None,
    }
    rows = [("file", text, expected) for text, expected in notices.items()]
    result_df = scan_licenses(create_df(spark, f"{FILE_SCHEMA}, expected string", rows))
    assert_same_rows(
        result_df.select("license", "expected"),
        [(spdx_id, spdx_id) for spdx_id in notices.values()],
    )


def test_detects_headers_spanning_uncommented_blank_lines(spark):
    code = generate_text(9, 300)
    bsd_2 = texts.BSD_TEXT.format(third_clause="")
    license_texts = {
        "MIT": texts.MIT_TEXT,
        "BSD-2-Clause": bsd_2,
        "BSD-3-Clause": BSD_3,
    }
    file_templates = [
        '"""{}\n"""\n{code}',
        "{code}\n/*\n{}\n*/\n{code}",
        "{code}\n\n{}\n\n{code}",
    ]
    headers = {
        file_template.format(COPYRIGHT_HEADER + variant, code=code): spdx_id
        for spdx_id, text in license_texts.items()
        for variant in (text, text.replace("\n", "\r\n"), text.replace("\n", "\n\n"))
        for file_template in file_templates
    }
    bsd_with_holder = BSD_3.replace(
        "the copyright holder", "\nQuillfeather Lantern Holdings\n"
    )
    headers[f"{bsd_with_holder}\n{code}"] = "BSD-3-Clause"
    all_license_names = " ".join(
        name for names in texts.LICENSE_NAMES.values() for name in names
    )
    headers[f"{all_license_names}\n\n{BSD_3}\n\n{all_license_names}"] = "BSD-3-Clause"
    headers["spdx\n\n" * 20_000] = None
    rows = [("file", text, expected) for text, expected in headers.items()]
    result_df = scan_licenses(create_df(spark, f"{FILE_SCHEMA}, expected string", rows))
    assert_same_rows(
        result_df.select("license", "expected"),
        [(spdx_id, spdx_id) for spdx_id in headers.values()],
    )


def test_cosine_similarity_matches_dense_reference_without_false_negatives(spark):
    templates = [("one", "red red green blue"), ("two", "green amber violet")]
    colours = ["red", "green", "blue", "amber", "violet", "red", "grey"]
    lines = [
        " ".join(c for n, c in enumerate(colours) if mask >> n & 1)
        for mask in range(1, 100)
    ]
    doc_frequencies = Counter(term for line in lines for term in set(line.split()))

    def normalized_tfidf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(101 / (1 + doc_frequencies[term])))
            for term, count in Counter(re.findall(r"\w+", text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(line: str) -> tuple:
        vector = normalized_tfidf(line)
        cosine, name = max(
            (
                sum(
                    vector.get(term, 0) * weight
                    for term, weight in normalized_tfidf(text).items()
                ),
                name,
            )
            for name, text in templates
        )
        return (name, cosine) if cosine >= 0.7 else (UNKNOWN_LICENSE, None)

    rows = [(str(n), line) for n, line in enumerate(lines)]
    files_df = create_df(spark, FILE_SCHEMA, [*rows, ("COPYING", "")])
    result_df = scan_licenses(files_df, templates, min_cosine=0.7).filter(
        "path <> 'COPYING'"
    )
    expected = [(str(n), *find_best_match(line)) for n, line in enumerate(lines)]
    assert_same_rows(result_df.select("path", "license", "cosine"), expected)


def test_handles_empty_table_and_rejects_invalid_min_cosine(spark):
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="min_cosine"):
        scan_licenses(create_df(spark, FILE_SCHEMA, []), min_cosine=0)

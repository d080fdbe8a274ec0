"""Tests for license detection and inheritance in synthetic repositories."""

import textwrap

from tests.llm.support import (
    as_text,
    assert_native_plan,
    collect_by_id,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardwatch.llm.license_texts import PROPRIETARY, TEMPLATES
from wardwatch.llm.licenses import UNKNOWN_LICENSE, scan_licenses

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2031 Zed Quill. All rights reserved.\n\n"
CODE = "\ndef main():\n    return 1\n"


def as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 72), "# ")


def test_detects_every_license_notice_in_wrapped_header(spark):
    notices = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    notices += [(name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES]
    rows = [
        (doc_id, "r", f"{doc_id}.py", f"# {COPYRIGHT_NOTICE}{as_comment(text)}{CODE}")
        for doc_id, (_, text) in enumerate(notices)
    ]
    rows_by_id = collect_by_id(scan_licenses(create_df(spark, FILES_SCHEMA, rows)))
    assert [rows_by_id[doc_id].license for doc_id in range(len(rows))] == [
        name for name, _ in notices
    ]
    assert all(0.65 <= row.similarity <= 1 for row in rows_by_id.values())


def test_prefers_inline_notice_and_falls_back_to_nearest_license_file(spark):
    trailing_notice = (
        f"{as_text(prose(0, 50_000))}\nThis text is licenced under CC BY-SA 4.0."
    )
    cases = [
        ("a", "LICENSE", COPYRIGHT_NOTICE + TEMPLATES["MIT"][-1], "MIT", "LICENSE"),
        ("a", "main.py", CODE, "MIT", "LICENSE"),
        ("a", "./src//deep/er/x.py", None, "MIT", "LICENSE"),
        ("a", "src/license.py", "def check_license(software): ...", "MIT", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            TEMPLATES["GPL-2.0"][-1],
            "GPL-2.0",
            "lib/COPYING.txt",
        ),
        ("a", "lib/sub/y.c", "", "GPL-2.0", "lib/COPYING.txt"),
        ("a", "library/z.c", CODE, "MIT", "LICENSE"),
        ("a", "lib/notes.md", trailing_notice, "CC-BY-SA-4.0", "lib/notes.md"),
        ("a", "lib/closed.c", COPYRIGHT_NOTICE, PROPRIETARY, "lib/closed.c"),
        (
            "a",
            "odd/LICENCE.md",
            "Ask Zed before you use this.",
            UNKNOWN_LICENSE,
            "odd/LICENCE.md",
        ),
        ("a", "odd/w.py", CODE, UNKNOWN_LICENSE, "odd/LICENCE.md"),
        ("a", None, CODE, None, None),
        ("a", "", CODE, "MIT", "LICENSE"),
        (
            "b",
            "lib/y.c",
            "My driving license expired under the winter sun.",
            None,
            None,
        ),
        (None, "LICENSE-2.0", TEMPLATES["Apache-2.0"][-1], "Apache-2.0", "LICENSE-2.0"),
        (None, "v.py", CODE, "Apache-2.0", "LICENSE-2.0"),
    ]
    files_df = create_df(
        spark, FILES_SCHEMA, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    )
    result_df = scan_licenses(
        with_conflicting_columns(files_df, "license", "folder", "file", "own")
    )
    actual = sorted(
        collect_sorted_rows(result_df.select("doc_id", "license", "license_path"))
    )
    assert actual == [(doc_id, *case[3:]) for doc_id, case in enumerate(cases)]
    assert_native_plan(result_df)


def test_handles_null_ids_duplicate_rows_ties_and_empty_input(spark):
    templates = {
        "Red": ["the red license applies"],
        "Blue": ["the blue license applies"],
    }
    rows = [
        (None, "r", f"LICENSE-{name}", texts[0]) for name, texts in templates.items()
    ]
    files_df = create_df(spark, FILES_SCHEMA, rows + [(1, "r", "x.py", CODE)] * 2)
    assert collect_sorted_rows(
        scan_licenses(files_df, templates).select("doc_id", "license", "origin")
    ) == [
        *[(1, "Red", "inherited")] * 2,
        (None, "Blue", "license_file"),
        (None, "Red", "license_file"),
    ]
    assert scan_licenses(files_df.limit(0)).collect() == []

"""Tests for detecting license texts and notices. All copyright holders are fictional."""

import re
import textwrap
from collections import defaultdict
from importlib import resources

import pytest

from tallyhouse.llm.licenses import (
    load_built_in_catalogue,
    canonicalize_lines,
    read_catalogue,
    scan_licenses,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.tables import to_tuples

LICENSE_TEXTS_DIR = resources.files("tallyhouse.llm") / "license_texts"
MIT, BSD = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)
APACHE, GPL = (
    (LICENSE_TEXTS_DIR / f"{name}.full.txt").read_text()
    for name in ("Apache-2.0", "GPL-3.0")
)
MIT_SPELLING_VARIANT = MIT.replace("sublicense", "sub-licence").replace(" and ", " & ")
CASES = {
    "as published": (MIT, True, ("MIT",)),
    "title and holder": (
        f"MIT License\n\nCopyright (c) 2020 A. Nobody\n\n{MIT}",
        True,
        ("MIT",),
    ),
    "as a comment": (
        textwrap.indent(textwrap.fill(MIT.upper(), 31), " * "),
        True,
        ("MIT",),
    ),
    "other spelling": (MIT_SPELLING_VARIANT, True, ("MIT",)),
    "other line ends": (
        "© 1999 Nobody\r\nAll rights reserved.\r\n" + BSD.replace("HOLDER", "OWNER"),
        True,
        ("BSD-3-Clause",),
    ),
    "one word changed": (MIT.replace("free of charge", "for a fee"), False, ()),
    "notices in prose": (
        f"{generate_text(1)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2)}\n# SPDX-License-Identifier: MIT",
        False,
        ("CC-BY-NC-4.0", "MIT"),
    ),
    "wrapped notice": (
        f"{generate_text(1)}\n\nThis work is licenced under the GNU\nGeneral Public Licence v3\n\nMore.",
        False,
        ("GPL-3.0",),
    ),
    "paragraphs inside a file": (
        f"Größe {generate_text(1)}\n\n{MIT}\n{generate_text(2)}",
        False,
        ("MIT",),
    ),
    "comments right next to code": (
        f"import os\n{textwrap.indent(BSD + MIT, '# ')}print(os.name)",
        False,
        ("BSD-3-Clause", "MIT"),
    ),
    "changed inside a file": (
        f"{generate_text(1)}\n\n{MIT.replace('sell', 'let')}",
        False,
        (),
    ),
    "long licence": (APACHE, True, ("Apache-2.0",)),
    "without its appendix": (APACHE[: APACHE.index("APPENDIX")], True, ("Apache-2.0",)),
    "long licence that quotes its header": (GPL, True, ("GPL-3.0", "GPL-3.0-or-later")),
    "long licence inside a file": (
        f"{generate_text(1)}\n{GPL}",
        False,
        ("GPL-3.0", "GPL-3.0-or-later"),
    ),
    "all on one line": (
        f"Copyright (c) 2020 A. {' '.join(MIT.split())}",
        True,
        ("MIT",),
    ),
    "holder and notice": (
        "Copyright 2020 Acme. Licensed under the MIT License.",
        True,
        ("MIT",),
    ),
    "holder named in the terms": (
        re.sub(r"(?i)the\s+copyright\s+holders?", "Acme Corp., Inc.", BSD),
        True,
        ("BSD-3-Clause",),
    ),
    "holder and denial": (
        "Copyright 2020 Acme. Not released under the MIT License.",
        False,
        (),
    ),
    "negated notice": ("Not released under the MIT License.", False, ()),
    "only a holder": ("Copyright 2001 A. Nobody", False, ()),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (n, text) for n, (text, _, _) in enumerate(CASES.values())
    ] + make_edge_case_rows()
    return to_tuples(
        scan_licenses(
            create_documents_df(spark, rows, clashing=True),
            load_built_in_catalogue(spark),
        )
    )


@pytest.mark.parametrize("number, name", list(enumerate(CASES)))
def test_detects_expected_licenses(scanned, number, name):
    assert [row[2:] for row in scanned if row[0] == number] == [CASES[name][1:]]


def test_scan_matches_brute_force_over_all_line_ranges(spark, scanned):
    catalogue_df = load_built_in_catalogue(spark)
    licenses_by_text = defaultdict(set)
    for name, text in to_tuples(
        catalogue_df.select("license", canonicalize_lines(catalogue_df.text))
    ):
        licenses_by_text[text.replace("\n", "")].add(name)
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _, _) in enumerate(CASES.values())]
    )
    for doc_id, text in to_tuples(
        docs_df.select("doc_id", canonicalize_lines(docs_df.text))
    ):
        lines = text.split()
        spans = (
            "".join(lines[start : end + 1])
            for end in range(len(lines))
            for start in range(end + 1)
        )
        expected = sorted(
            {name for span in spans for name in licenses_by_text.get(span, ())}
        )
        assert [list(row[3]) for row in scanned if row[0] == doc_id] == [expected]


def test_license_variants_have_same_digest(scanned):
    assert len({digest for doc_id, digest, *_ in scanned if doc_id in (0, 2, 3)}) == 1


def test_edge_case_rows_match_no_license_and_are_deduplicated(scanned):
    edge_case_results = [row[2:] for row in scanned if row[0] not in range(len(CASES))]
    assert edge_case_results == [(False, ())] * len(set(make_edge_case_rows()))


def test_detects_notice_at_end_of_long_document(spark):
    lines = [
        *(f"line {number}" for number in range(200_000)),
        "SPDX-License-Identifier: ISC",
    ]
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "\n".join(lines))]),
        load_built_in_catalogue(spark),
    )
    assert to_tuples(result_df, "licenses") == [(("ISC",),)]


def test_reads_catalogue_from_directory(spark, tmp_path):
    files = {"Own-1.0.txt": "Do as\nyou like.", "Twin": "do as you like", "No": "."}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    docs_df = create_documents_df(spark, [(1, "DO AS YOU LIKE!"), (2, "")])
    result_df = scan_licenses(docs_df, read_catalogue(spark, str(tmp_path)))
    assert sorted(to_tuples(result_df, "doc_id", "licenses")) == [
        (1, ("Own-1.0", "Twin")),
        (2, ()),
    ]


def test_handles_empty_inputs(spark):
    catalogue_df = load_built_in_catalogue(spark)
    assert scan_licenses(create_documents_df(spark, []), catalogue_df).count() == 0
    unmatched_df = scan_licenses(
        create_documents_df(spark, [(1, MIT)]), catalogue_df.limit(0)
    )
    assert to_tuples(unmatched_df, "licenses") == [((),)]

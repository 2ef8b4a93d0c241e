"""Test that license detection matches equivalent wording and rejects substantive changes."""

import re
import textwrap
from hashlib import sha256
from importlib.resources import files

import pytest

from ebbline.llm.license_texts import MIT, iter_standard_texts
from ebbline.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    read_licenses,
    scan_licenses,
    standard_licenses,
)
from tests.llm.samples import generate_text, write_and_read_corpus

BSD = next(
    text for license_id, text in iter_standard_texts() if license_id == "BSD-3-Clause"
)
RESPELLED_MIT = MIT.replace("sublicense", "sub-licence").replace("and this", "& this")
RENUMBERED_BSD = BSD.replace("1. ", "(a) ").replace("2. ", "* ").replace("3. ", "iii) ")

# (text, whole-document license, contained licenses). The copyright holders are fictional.
CASES = [
    (MIT, "MIT", ["MIT"]),
    (
        f"The MIT Licence\r\n\r\nCopyright (c) 2031 Example Ltd\r\n{RESPELLED_MIT}",
        "MIT",
        ["MIT"],
    ),
    (
        textwrap.indent(textwrap.fill(MIT.upper().replace('"', "“"), 23), " * "),
        "MIT",
        ["MIT"],
    ),
    (MIT.replace("without restriction", "with restriction"), None, []),
    (
        "© Example\nAll rights reserved.\n"
        + RENUMBERED_BSD.replace(" HOLDER", "\nOWNER"),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (f"{generate_text(1, 50_000)}\nReleased under the MIT License.", None, ["MIT"]),
    (
        "Text.\n\nLicensed under the Apache\nLicence, version 2.0\n \nMore.",
        None,
        ["Apache-2.0"],
    ),
    (
        "// SPDX-License-Identifier: ISC\ncode\nLicensed under CC BY-NC 4.0.",
        None,
        ["CC-BY-NC-4.0", "ISC"],
    ),
    (f"Copyright (c) 2020 Foo. {' '.join(MIT.split())}", "MIT", ["MIT"]),
    (
        f"MIT License Copyright 2020 J. Doe Inc. and others. {' '.join(MIT.split())}",
        "MIT",
        ["MIT"],
    ),
    (f"Copyright 2020 Foo. Not for sale.\n{MIT}", None, ["MIT"]),
    ("Copyright 2020 Foo. Released under the MIT License.", "MIT", ["MIT"]),
    (
        f"# Tool\n\n{generate_text(2, 90)}\n## Licence\n{MIT}\nThanks!\n{BSD}",
        None,
        ["BSD-3-Clause", "MIT"],
    ),
    (f"# Tool\n{MIT.replace('NO EVENT', 'ANY EVENT')}\nThanks!", None, []),
    (
        "Licensed under the GNU General Public License, version 3.\n",
        "GPL-3.0",
        ["GPL-3.0"],
    ),
    ("It is not released under the MIT License.", None, []),
    ("Copyright 2031 Example", None, []),
    ("", None, []),
    (None, None, []),
]


@pytest.fixture(scope="module")
def findings(spark, tmp_path_factory):
    rows = [*enumerate(text for text, _, _ in CASES), (0, MIT), (None, MIT)]
    docs = write_and_read_corpus(spark, rows, tmp_path_factory.mktemp("licences"))
    results = scan_licenses(docs, standard_licenses(spark)).collect()
    assert len(results) == len(CASES) + 1
    return {row.doc_id: row for row in results}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_only_complete_license_texts_match(findings, case):
    assert (findings[case].document_license, findings[case].licenses) == CASES[case][1:]


def test_equivalent_texts_have_same_digest(findings):
    assert len({findings[case].canonical_sha256 for case in (0, 2, None)}) == 1


def test_identifies_long_license_documents(spark, tmp_path):
    names = [
        "Apache-2.0",
        "Artistic-1.0-Perl",
        "CC0-1.0",
        "GFDL-1.2",
        "GFDL-1.3",
        "GPL-1.0",
    ]
    names += [
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
    ]
    license_dir = files("ebbline.llm") / "long_licenses"
    texts = {
        name: (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in names
    }
    apache = texts["Apache-2.0"]
    end_marker = "END OF TERMS AND CONDITIONS"
    # The copyright holder and the altered terms are fictional.
    cases = [
        *texts.items(),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Example Ltd"),
        ),
        ("Apache-2.0", apache.partition(end_marker)[0]),
        ("GPL-2.0", texts["GPL-2.0"].partition(end_marker)[0] + end_marker),
        ("GFDL-1.3", texts["GFDL-1.3"].partition("ADDENDUM:")[0]),
        (
            "GPL-3.0",
            textwrap.indent(texts["GPL-3.0"].upper(), "# ").replace("\n", "\r\n"),
        ),
        (None, apache.replace("irrevocable", "revocable")),
        (None, apache[: len(apache) // 2]),
    ]
    docs = write_and_read_corpus(
        spark, [*enumerate(text for _, text in cases)], tmp_path
    )
    actual = sorted(scan_licenses(docs, standard_licenses(spark)).collect())
    assert [row.document_license for row in actual] == [name for name, _ in cases]


def test_long_licenses_match_when_rewrapped_or_embedded(spark, tmp_path):
    cases = []
    for file in (files("ebbline.llm") / "long_licenses").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        paragraphs = [
            " ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", text)
        ]
        unwrapped = "\n\n".join(paragraphs)
        layouts = [
            re.sub(rf"(?m)(.{{1,{n}}})(?: |$)", r"\1\n", unwrapped)
            for n in range(40, 121)
        ]
        layouts += [unwrapped, " ".join(paragraphs), textwrap.fill(text, 72)]
        cases += [((name, name), layout) for layout in layouts]
        cases.append(
            ((None, name), f"Read me.\n{textwrap.indent(layouts[0], '> ')}\nThe end.")
        )
    docs = write_and_read_corpus(
        spark, [*enumerate(text for _, text in cases)], tmp_path
    ).repartition(8)
    actual = sorted(scan_licenses(docs, standard_licenses(spark)).collect())
    for row, ((document_license, name), _) in zip(actual, cases, strict=True):
        assert row.document_license == document_license and name in row.licenses, (
            row.doc_id,
            name,
        )


def plain_form(text: str) -> str:
    """Return the canonical form of a text, assuming it has no copyright notice or list marker."""
    text = text.lower()
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, canonical)
    return "".join(filter(str.isalnum, text))


def test_scan_matches_brute_force_over_all_line_ranges(spark, tmp_path):
    licenses = {
        "Long": generate_text(1, 150),
        "Akin": generate_text(1, 40) + generate_text(2, 60),
        "Short": "Free & easy",
    }
    parts = [
        *licenses.values(),
        licenses["Long"].upper(),
        licenses["Long"][:-9],
        generate_text(3, 50),
        "Not free",
    ]
    texts = [
        f"{a}\n{b}\n\n{c}" for a in parts for b in parts for c in ("", licenses["Long"])
    ] + parts
    name_by_text = {plain_form(text): name for name, text in licenses.items()}
    expected = []
    for doc_id, text in enumerate(texts):
        lines, canonical = [*map(plain_form, text.split("\n"))], plain_form(text)
        spans = {
            "".join(lines[a:b])
            for a in range(len(lines))
            for b in range(len(lines) + 1)
        }
        names = sorted(name_by_text[span] for span in spans & name_by_text.keys())
        expected.append(
            (
                doc_id,
                sha256(canonical.encode()).hexdigest(),
                name_by_text.get(canonical),
                names,
            )
        )
    licenses_df = spark.createDataFrame(
        [*licenses.items()], "license_id string, text string"
    )
    result_df = scan_licenses(
        write_and_read_corpus(spark, [*enumerate(texts)], tmp_path), licenses_df
    )
    assert sorted(result_df.collect()) == expected


def test_license_directory_above_broadcast_threshold(spark, docs, rows, tmp_path):
    for name, text in (
        ("Common", generate_text(1001, 60)),
        ("Twin", generate_text(1001, 60)),
        ("Blank", "..."),
    ):
        (tmp_path / f"{name}.txt").write_text(text.upper(), encoding="utf-8")
    licenses_df = read_licenses(spark, str(tmp_path))
    actual = scan_licenses(docs, licenses_df, max_broadcast_digests=0).collect()
    assert len(actual) == len(set(rows))
    assert [row[2:] for row in actual if row.licenses] == [
        ("Common", ["Common", "Twin"])
    ] * 50

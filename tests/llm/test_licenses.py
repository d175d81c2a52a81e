"""Tests for license detection anywhere in a text and inheritance from the nearest license file."""

import random
import textwrap

import pytest

from tapewise.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TITLE_VARIANTS,
    STANDARD_TEXTS,
    TEMPLATES,
)
from tapewise.llm.licenses import TemplateMatcher, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"
MIT_FILE = f"Copyright (c) 2020 Example Ltd. All rights reserved.\n\n{TEMPLATES['MIT'][-1]}\n\n{generate_prose(0, 200)}"
GPL_HEADER = textwrap.indent(
    textwrap.fill(" ".join(TEMPLATES["GPL-2.0"][-1].split()), 50), " * "
)

# The copyright holder is fictional.
BSD_FILE = """Copyright (c) 2020 Example Ltd.
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY EXAMPLE LTD "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
EXAMPLE LTD BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
ENDORSEMENT_CLAUSE = "to endorse or promote products derived from this software without specific prior written permission"


@pytest.fixture(scope="module")
def templates():
    return TemplateMatcher()


@pytest.mark.parametrize(
    ("text", "license"),
    [
        (MIT_FILE, "MIT"),
        (f"/*\n * main.c\n *\n{GPL_HEADER}\n */\nint main() {{}}", "GPL-2.0"),
        ("# SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause"),
        (
            f"{generate_prose(1, 9000)}\nThis work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (
            f"{generate_prose(2, 50)}\nLICENSED UNDER CC BY-NC 4.0\n{generate_prose(3, 50)}",
            "CC-BY-NC-4.0",
        ),
        (
            f"{generate_prose(4, 50)} Released under the MIT License. {generate_prose(5, 50)}",
            "MIT",
        ),
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
    ],
    ids=range(7),
)
def test_detects_license_notice(templates, text, license):
    assert templates.notices(text)[0][0] == license


@pytest.mark.parametrize(
    ("clause", "license"),
    [
        ("", "BSD-2-Clause"),
        (
            f" * Neither the name of Example nor the names of its contributors may be used {ENDORSEMENT_CLAUSE}.",
            "BSD-3-Clause",
        ),
        (
            f" * The name of the author may not be used {ENDORSEMENT_CLAUSE}.",
            "BSD-3-Clause",
        ),
    ],
    ids=range(3),
)
def test_bsd_variant_is_detected_by_clauses_and_inherited(spark, clause, license):
    files_df = spark.createDataFrame(
        [(1, "a/LICENSE", BSD_FILE.format(clause)), (2, "a/b.c", "code")], FILES_SCHEMA
    )
    scanned_rows = sorted(
        scan_licenses(files_df).select("doc_id", "license", "stated").collect()
    )
    assert scanned_rows == [
        (1, license, [license, ALL_RIGHTS_RESERVED]),
        (2, license, []),
    ]


@pytest.mark.parametrize("license", sorted(STANDARD_TEXTS))
def test_detects_standard_text_as_file_and_as_comment(templates, license):
    text = f"All rights reserved.\n\n{STANDARD_TEXTS[license]}"
    comment = textwrap.indent(textwrap.fill(text, 60), "# ")
    assert [
        templates.notices(variant)[0][0]
        for variant in (text, f"{comment}\n{generate_prose(0, 3000)}")
    ] == [license] * 2


def test_every_license_has_standard_text_or_title_variant(templates):
    title_variants = {
        name: (title, base)
        for base, titles in TITLE_VARIANTS.items()
        for name, title in titles.items()
    }
    assert set(TEMPLATES) <= {*STANDARD_TEXTS, *title_variants, ALL_RIGHTS_RESERVED}
    for name, (title, base) in title_variants.items():
        # Build a synthetic text from the variant's title and the base license's terms.
        assert (
            templates.notices(
                title + "\n\n" + STANDARD_TEXTS[base].split("\n\n", 2)[2]
            )[0][0]
            == name
        )


def test_every_template_is_its_own_best_match(templates):
    for name, texts in TEMPLATES.items():
        assert [templates.best_match(text) for text in texts] == [
            (name, pytest.approx(1))
        ] * len(texts)


def test_ignores_incidental_license_keywords(templates):
    non_notices = [
        "You need a driving license in version 3 of the game.",
        "They studied at MIT.",
        "License",
        "Version 2.0",
    ]
    assert not any(
        templates.notices(text or "") for text in [*non_notices, *EDGE_CASE_TEXTS]
    )


def test_detects_embedded_templates_and_tolerates_missing_words_in_long_ones(templates):
    rng = random.Random(0)
    for name, text in (
        (name, text) for name, texts in TEMPLATES.items() for text in texts
    ):
        # Simulate corruption by randomly dropping lowercase words from long templates.
        retained_words = [
            word
            for word in text.split()
            if len(text) < 150 or not word.islower() or rng.random() < 0.9
        ]
        assert (
            templates.notices(
                f"{generate_prose(0, 80)}\n\n{' '.join(retained_words)}\n\n{generate_prose(1, 80)}"
            )[0][0]
            == name
        )


def test_files_inherit_from_nearest_license_file(any_spark):
    apache = TEMPLATES["Apache-2.0"][0]
    isc = TEMPLATES["ISC"][0]
    rows = [
        ("a/LICENSE", MIT_FILE, "MIT", None),
        ("a/x.py", None, "MIT", "a/LICENSE"),
        ("a/x.py", None, "MIT", "a/LICENSE"),
        ("/a//b/c/deep.py", "code", "MIT", "a/LICENSE"),
        ("a/own.c", GPL_HEADER, "GPL-2.0", None),
        ("a/vendor/COPYING.txt", apache, "Apache-2.0", None),
        ("a/vendor/licence", f"Mostly {isc}", "ISC", None),
        ("a/vendor/lib/y.py", "", "Apache-2.0", "a/vendor/COPYING.txt"),
        ("a/unclear/LICENSE", "Ask us.", "MIT", "a/LICENSE"),
        ("./a/./dotted.py", "code", "MIT", "a/LICENSE"),
        ("ab/license_check.c", GPL_HEADER, "GPL-2.0", None),
        ("ab/z.py", "code", None, None),
        ("c/MIT-LICENSE.txt", MIT_FILE, "MIT", None),
        ("c/z.py", "code", "MIT", "c/MIT-LICENSE.txt"),
        ("top.py", "code", None, None),
        ("", None, None, None),
        (None, isc, "ISC", None),
    ]
    files_df = any_spark.createDataFrame(
        [(None, path, text) for path, text, *_ in rows], FILES_SCHEMA
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(files_df, "license", "directory", "own")
    )
    assert_same_rows(
        scanned_df.select("path", "license", "inherited_from"),
        [(path, *expected) for path, _, *expected in rows],
    )


def test_root_license_file_applies_to_all_paths(spark):
    files_df = spark.createDataFrame(
        [(1, "LICENSE", MIT_FILE), (2, "a/b/c", None), (3, None, None)], FILES_SCHEMA
    )
    assert_same_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        [(1, "MIT"), (2, "MIT"), (3, None)],
    )
    assert scan_licenses(files_df.limit(0)).isEmpty()

"""Tests for license scanning, using synthetic documents that embed public license text."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from cuadre.llm import license_templates, queries
from cuadre.llm.licenses import find_license_matches, scan_licenses
from tests.llm.support import make_documents, generate_text, sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_sorted


def dice(left, right):
    left, right = (set(pairwise(text.split())) for text in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    templates = [
        (f"L{size:02d}", generate_text(size // 4, size)) for size in range(2, 40)
    ]

    def perturb_text(text):
        words = [word for word in text.split() if rng.random() > 0.05]
        return " ".join(words + generate_text(rng.random(), rng.randrange(4)).split())

    texts = [perturb_text(text) for _, text in templates * 15]
    best_matches = [
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = [
        (doc_id, name, -score)
        for doc_id, (score, name) in enumerate(best_matches)
        if -score >= min_dice
    ]
    assert 0 < len(expected) < len(texts)
    matches_df = find_license_matches(make_documents(spark, texts), templates, min_dice)
    template_bigrams = {name: set(pairwise(text.split())) for name, text in templates}
    overlap_counts = [
        len(template_bigrams[name] & set(pairwise(texts[doc_id].split())))
        for doc_id, name, _ in expected
    ]
    assert_same_rows(
        matches_df.collect(),
        [(*row, count) for row, count in zip(expected, overlap_counts)],
    )


def test_detects_license_files_headers_and_notices(spark):
    header = textwrap.indent(license_templates.APACHE_HEADER, "# ", lambda line: True)
    cases = {
        f"Copyright (c) 2020 Nobody\n{license_templates.MIT}".upper(): ["MIT"],
        f"{generate_text(1, 900)}\n{license_templates.ISC}\n{generate_text(2, 900)}": [
            "ISC"
        ],
        f"{header}\n{generate_text(3, 500)}".replace("\n", "\r\n"): ["Apache-2.0"],
        license_templates.TEMPLATES[2][1]: ["BSD-2-Clause"],
        license_templates.TEMPLATES[3][1].replace("copyright holder", "firm"): [
            "BSD-3-Clause"
        ],
        f"{generate_text(4)}. Released under the MIT licence! {generate_text(5)}": [
            "MIT"
        ],
        "// SPDX-License-Identifier: GPL-2.0\nLicensed under CC BY 4.0": [
            "CC-BY-4.0",
            "GPL-2.0",
        ],
        "This work is licensed under the Made-Up License": [],
        "They studied at MIT and lost a driving license under the bridge.": [],
    }
    scanned_df = scan_licenses(make_documents(spark, cases))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(scanned_df)
    )
    assert [row.licenses for row in sorted(scanned_df.collect())] == list(
        cases.values()
    )


def test_detects_long_licenses_and_multiple_licenses_per_file(spark):
    templates_by_name = dict(reversed(license_templates.TEMPLATES))
    mit = templates_by_name["MIT"]
    bsd = templates_by_name["BSD-3-Clause"]
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    agpl_mention = "Use with the GNU Affero General Public License."
    lgpl_variant = templates_by_name["LGPL-2.1"].replace(
        "program", "library"
    ).partition("see <")[0] + generate_text(1, 20)
    cases = {
        f"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{generate_text(1)}": [
            "GPL-2.0"
        ],
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{generate_text(1)}": [
            "LGPL-3.0"
        ],
        "\n\n".join(
            [
                agpl_mention,
                generate_text(1),
                generate_text(2),
                templates_by_name["GPL-3.0"],
            ]
        ): ["GPL-3.0"],
        lgpl_variant: ["LGPL-2.1"],
        "\n\n".join([generate_text(1, 5), mit, generate_text(2, 5), bsd]): [
            "BSD-3-Clause",
            "MIT",
        ],
        mit.replace("The above", f"{generate_text(1)}\n\nThe above"): ["MIT"],
        f"All rights reserved.\n{mit.replace('hereby ', '')}": [
            "MIT",
            rights_reserved_id,
        ],
    }
    scanned_rows = sorted(scan_licenses(make_documents(spark, cases)).collect())
    assert [(row.license, row.licenses) for row in scanned_rows] == [
        (names[0], sorted(names)) for names in cases.values()
    ]


def test_detects_every_template_embedded_in_prose(spark):
    cases = [
        (
            separator.join(
                [
                    generate_text(1),
                    text.strip().replace("\n\n", paragraph_separator),
                    generate_text(2),
                ]
            ),
            name,
        )
        for name, text in license_templates.TEMPLATES
        for separator, paragraph_separator in (("\n", "\n\n"), (" ", " "))
    ]
    scanned_rows = sorted(
        scan_licenses(make_documents(spark, [text for text, _ in cases])).collect()
    )
    is_correct = [
        (row.licenses, row.dice) == ([name], 1.0)
        for row, (_, name) in zip(scanned_rows, cases)
    ]
    assert sum(is_correct) == len(cases)


def test_detects_modified_and_adjacent_licenses_in_prose(spark):
    templates_by_name = dict(reversed(license_templates.TEMPLATES))
    mit = templates_by_name["MIT"]
    bsd = templates_by_name["BSD-3-Clause"]
    cases = {
        mit.replace("The above", f"{generate_text(3, 25)} The above"): ["MIT"],
        mit.replace("hereby ", "").replace("AUTHORS", "MAKERS"): ["MIT"],
        f"{mit} {bsd}": ["BSD-3-Clause", "MIT"],
        f"{bsd} {generate_text(3, 10)} {bsd}": ["BSD-3-Clause"],
        f"{bsd} {templates_by_name['BSD-2-Clause']}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{templates_by_name['GPL-2.0']} {templates_by_name['LGPL-3.0']}": [
            "GPL-2.0",
            "LGPL-3.0",
        ],
        "the parser was released under the MIT licence last spring": ["MIT"],
        "this work is licensed under the Made-Up License": [],
        mit[: len(mit) // 2]: [],
    }
    texts = [
        " ".join([generate_text(1), *text.split(), generate_text(2)]) for text in cases
    ]
    scanned_rows = sorted(scan_licenses(make_documents(spark, texts)).collect())
    assert [row.licenses for row in scanned_rows] == list(cases.values())


def test_detects_licenses_in_sample_documents(spark, sample_root):
    license_notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    licenses_by_doc = dict(
        collect_sorted(
            queries.document_licenses(spark, sample_root), "doc_id", "licenses"
        )
    )
    for doc_id, text in sample_rows(sample_root, "documents", "doc_id", "text"):
        assert {
            name for name, notice in license_notices.items() if notice in text
        } <= set(licenses_by_doc[doc_id])
        assert re.search("(?i)licen|rights", text) or not licenses_by_doc[doc_id]


def test_handles_edge_case_rows(spark):
    tied_notices = "Released under the MIT License\nReleased under the ISC License"
    long_text = f"{generate_text(1, 100_000)}\n{tied_notices}"
    rows = [
        (1, None),
        (2, ""),
        (3, tied_notices),
        (3, tied_notices),
        (4, long_text),
        (None, tied_notices),
    ]
    assert collect_sorted(scan_licenses(make_documents(spark, rows))) == [
        *[(doc_id, None, None, []) for doc_id in (1, 2)],
        *[(doc_id, "ISC", 1.0, ["ISC", "MIT"]) for doc_id in (3, 3, 4, None)],
    ]
    assert collect_sorted(
        scan_licenses(make_documents(spark, [tied_notices]), templates=[])
    ) == [(0, None, None, [])]
    assert collect_sorted(scan_licenses(make_documents(spark, []))) == []

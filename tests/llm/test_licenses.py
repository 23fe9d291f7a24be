"""Tests that licenses are detected anywhere in a document and that size-based pruning misses no matches."""

import textwrap
from collections import Counter
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import queries
from keyloom.llm.license_templates import TEMPLATES
from keyloom.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.support import documents, read_rows
from tests.support import get_physical_plan, rows

INDEX = TemplateIndex(TEMPLATES, 0.8)
LINES = st.lists(
    st.lists(st.sampled_from("xyz"), min_size=1, max_size=7), min_size=1, max_size=5
)


def dice_coefficient(left: list[str], right: list[str]) -> float:
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    return 2 * (a & b).total() / max(a.total() + b.total(), 1)


@settings(deadline=None, database=None, max_examples=300)
@given(LINES, LINES, st.sampled_from([0.5, 0.8, 1.0]))
def test_best_similarity_matches_brute_force(lines, templates, threshold):
    passages = [
        sum(lines[start:stop], [])
        for start, stop in combinations(range(len(lines) + 1), 2)
    ]
    best_similarity = max(
        dice_coefficient(passage, template)
        for passage in passages
        for template in templates
    )
    index = TemplateIndex(
        [("any", " ".join(template)) for template in templates], threshold
    )
    matches = index.matches("\n".join(map(" ".join, lines)).encode())
    assert [match.similarity for match in matches[:1]] == (
        [best_similarity] if best_similarity >= threshold else []
    )


def test_detects_every_template_in_reflowed_comment():
    for name, text in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(text.upper().replace("LICENSE", "Licence"), 50), " * "
        )
        (match,) = INDEX.matches(
            f"int first;\n/*\n{comment}\n */\nint second;".encode()
        )
        assert (match.license, match.similarity) == (name, 1.0)


def test_detects_edited_license_and_ignores_mentions():
    edited = next(text for name, text in TEMPLATES if name == "BSD-3-Clause").replace(
        "COPYRIGHT HOLDER", "REGENT"
    )
    (match,) = INDEX.matches(edited.encode())
    assert match.license == "BSD-3-Clause" and 0.9 < match.similarity < 1
    assert not INDEX.matches(
        b"We discussed whether the MIT License suits us.\nThis work is licensed under Foo."
    )


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    filler = "Plain wörds here. " * 20_000
    values = [(1, None), (2, ""), (None, notice), (None, notice)]
    values += [(3, f"© 2020 Ann. All rights reserved.\n{filler}{notice}")]
    scanned_df = scan_licenses(documents(spark, values))
    actual = sorted(scanned_df.collect(), key=lambda row: row.doc_id or 0)
    assert [(row.license, row.similarity) for row in actual] == [("MIT", 1)] * 2 + [
        (None, None)
    ] * 2 + [("MIT", 1)]
    assert actual[2].licenses == [] and actual[4].licenses == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]
    assert (
        values[4][1].encode()[actual[4].matches[0].start : actual[4].matches[0].end]
        == notice.encode()
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert not rows(scan_licenses(documents(spark, [])), "doc_id")


def test_detects_notices_in_sample_corpus(spark, data_root):
    notices_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in queries.license_matches(spark, str(data_root / "sf0.01")).collect()
    }
    for doc_id, text in read_rows(data_root / "sf0.01", "documents", "doc_id", "text"):
        assert {
            name for name, notice in notices_by_license.items() if notice in text
        } <= set(licenses_by_doc[doc_id])
        assert (
            not licenses_by_doc[doc_id]
            or "under" in text.lower()
            or "reserved" in text.lower()
        )
    assert set(notices_by_license) <= {
        name for names in licenses_by_doc.values() for name in names
    }

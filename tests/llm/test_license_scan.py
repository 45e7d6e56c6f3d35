import textwrap

import pytest

from tallyframe.llm import license_templates as templates
from tallyframe.llm.license_scan import LicenseScanner, scan_licenses
from tallyframe.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    random_text,
    read_sample_texts,
)

SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(templates.get_standard_templates(), 0.8)
    return lambda text: sorted(scanner.findings(text))


def test_each_template_matches_only_its_own_license_at_any_offset(scan):
    for n, (license_id, license_text) in enumerate(templates.get_standard_templates()):
        comment_block = textwrap.indent(textwrap.fill(license_text, 60), " * ")
        findings = scan(
            f"{random_text(n, 7 * n)}\n{comment_block}\n{random_text(-n, 90)}"
        )
        assert [finding[2:4] for finding in findings] == [(license_id, "exact")]


def test_finding_reports_span_saving_and_word_differences(spark):
    text = (
        f"☃ {random_text(1, 30)}. Released under the MIT Licence. {random_text(2, 30)}"
    )
    [[finding]] = collect_column_by_id(
        scan_licenses(make_docs(spark, [text])), "licenses"
    )
    assert text[finding.start : finding.end] == "under the MIT Licence"
    assert (finding.license_id, finding.wording, finding.similarity) == (
        "MIT",
        "reworded",
        0.8,
    )
    assert finding.differences == [("licensed", "")]
    assert finding.saving > 0.25


def test_added_restriction_marks_license_as_altered(scan):
    # A synthetic variant of the license.
    [finding] = scan(
        templates.MIT.replace("to any person", "to any noncommercial person")
    )
    assert (finding[2], finding[3], finding[-1]) == (
        "MIT",
        "altered",
        [("", "noncommercial")],
    )


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Homemade License.",
        "This file is not licensed under the MIT License.",
        "This file is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "She lost her license under the bridge at MIT, and all the seats were reserved.",
    ],
)
def test_ignores_mentions_and_unknown_licenses(scan, text):
    assert scan(text) == []


def test_finds_each_notice_once_in_long_text(scan):
    notices = list(SAMPLE_NOTICES) * 20
    findings = scan(random_text(0, 200_000) + " " + "\n".join(notices) + templates.ISC)
    assert [finding[2] for finding in findings] == [
        *map(SAMPLE_NOTICES.get, notices),
        "ISC",
    ]


def test_edge_case_texts_have_no_findings_and_custom_templates_require_a_cue(spark):
    docs = make_docs(
        spark, [*EDGE_CASE_TEXTS, "Copyright belongs to the moon cheese guild"]
    )
    custom_templates = [("Moon", "Copyright belongs to the Moon Cheese Guild.")]
    actual = collect_column_by_id(scan_licenses(docs, custom_templates), "licenses")
    assert [[x.license_id for x in row] for row in actual] == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [["Moon"]]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, [("Moon", "Take as much cheese as you like.")])


def test_finds_sample_notices_without_false_positives(spark, sample_dir):
    actual = collect_column_by_id(document_licenses(spark, sample_dir), "license_ids")
    texts = read_sample_texts(sample_dir).values()
    assert actual == [
        ",".join(v for k, v in SAMPLE_NOTICES.items() if k in text) for text in texts
    ]

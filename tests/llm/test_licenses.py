import pytest

from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    assert_preserves_input,
    to_multiset,
    collect_by_id,
    create_documents,
    generate_text,
    run_sql,
)
from tiffin.llm.license_notices import standard_templates
from tiffin.llm.licenses import fit_license_model, scan_licenses
from tiffin.llm.queries import document_licenses


@pytest.fixture(scope="module")
def model(awkward):
    return fit_license_model(awkward)


def scan_texts(spark, model, texts):
    rows_by_id = collect_by_id(scan_licenses(create_documents(spark, texts), model))
    return [rows_by_id[doc_id] for doc_id in range(len(rows_by_id))]


def test_detects_every_template_embedded_in_text(spark, model):
    families, notices = zip(
        *(
            (family, text)
            for family, texts in standard_templates().items()
            for text in texts
        )
    )
    rows = scan_texts(
        spark,
        model,
        [
            f"{generate_text(1, 30)}.\n{notice}\n{generate_text(2, 30)}"
            for notice in notices
        ],
    )
    assert [row.licenses for row in rows] == [[family] for family in families]


def test_detects_paraphrased_and_line_wrapped_notices(spark, model):
    notices = {
        "# This project is licensed under the\r\n# MIT license, see the file.": "MIT",
        "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
        "Photos are released under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
        " * The code is distributed under the terms of the GNU Lesser\n * General Public License v3.": "LGPL",
    }
    assert [row.license for row in scan_texts(spark, model, notices)] == list(
        notices.values()
    )


def test_lists_every_license_in_a_paragraph(spark, model):
    mit = "released under the MIT License"
    non_commercial = "licensed under CC BY-NC 4.0"
    paragraphs = {
        f"The code is {mit}. The pictures are {non_commercial}.": ["CC-BY-NC", "MIT"],
        generate_text(1, 30): [],
        f"{mit}\n{non_commercial}\n{mit}\n{non_commercial}": ["CC-BY-NC", "MIT"],
        "Licensed under the GNU\nLesser General Public License": ["LGPL"],
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "Apache",
            "proprietary",
        ],
    }
    rows = scan_texts(
        spark,
        model,
        [f"{generate_text(2, 30)}.\n{paragraph}" for paragraph in paragraphs],
    )
    for row, families in zip(rows, paragraphs.values()):
        assert row.licenses == families
        assert [(finding.paragraph, finding.family) for finding in row.findings] == [
            (1, name) for name in families
        ]
    assert rows[-1].license == "Apache"


def test_incidental_mentions_and_unknown_licenses_are_not_confirmed(spark, model):
    texts = [
        "Researchers at MIT released a study under embargo.",
        "The Apache lived under the desert sun.",
        "The general public needs no license to fish here.",
        "Licensed under the Example Community Agreement.",
    ]
    assert [row.license for row in scan_texts(spark, model, texts)] == ["unknown"] * 4


def test_paragraphs_of_long_text_are_classified_independently(spark, model):
    text = f"Released under the MIT License.\n{generate_text(1, LONG_TEXT_WORDS)}\n\nLicensed under CC BY-NC 4.0."
    [row] = scan_texts(spark, model, [text])
    assert [(finding.paragraph, finding.family) for finding in row.findings] == [
        (0, "MIT"),
        (2, "CC-BY-NC"),
    ]
    assert row.licenses == ["CC-BY-NC", "MIT"]
    assert row.probability > 0.9


def test_query_detects_notices_in_sample_data(spark, sample_folder):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = run_sql("SELECT doc_id, text FROM documents", sample_folder)
    expected = [
        (doc_id, ",".join(name for name in phrases if phrases[name] in text))
        for doc_id, text in texts
    ]
    assert to_multiset(
        document_licenses(spark, sample_folder).select("doc_id", "licenses")
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_empty_input(spark, awkward, model):
    scanned_df = scan_licenses(awkward, model)
    assert_preserves_input(scanned_df, awkward)
    assert to_multiset(
        scanned_df.select("license", "probability", "n_unconfirmed")
    ) == {("unknown", None, 0): 9}
    assert scan_licenses(awkward.limit(0), model).isEmpty()
    custom_model = fit_license_model(
        awkward.limit(0), {"house": ["Shared on the friendly terms of our house."]}
    )
    assert (
        scan_texts(spark, custom_model, ["Shared on the friendly terms of our house!"])[
            0
        ].license
        == "house"
    )

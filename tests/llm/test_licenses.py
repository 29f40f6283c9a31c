"""Tests for license detection on synthetic notices and held-out paragraphs."""

import pytest

from chattrail.llm import queries
from chattrail.llm.licenses.catalog import UNKNOWN_LICENSE, generate_training_paragraphs
from chattrail.llm.licenses.classifier import LicenseClassifier
from chattrail.llm.licenses.scan import scan_licenses
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    get_sample_dir,
    load_sample_rows,
)

LICENSE_NOTICES = {
    "Our code is offered under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software and\n"
    '# associated documentation files (the "Software"), to deal': "MIT",
    "LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.!!": "Apache",
    "You may copy it under the GNU General\nPublic License, either version 2 or any later one.": "GPL",
    "This library comes under the GNU Lesser General Public License.": "LGPL",
    "Network use is covered by the GNU Affero General Public License.": "AGPL",
    "Copyright 2020 Nobody. All rights reserved. Shared under the BSD 3-Clause terms.": "BSD",
    "Photo: Nobody, CC BY-SA 4.0": "CC-BY-SA",
    "Licensed under CC BY 4.0.": "CC-BY",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "© 2021 Nobody Ltd. All rights reserved.": "proprietary",
    "Released under the Frobnicate Public License, version 2.0.": UNKNOWN_LICENSE,
    "A fishing license is sold to the general public under strict terms.": UNKNOWN_LICENSE,
    "MIT researchers moved the site to Apache.": UNKNOWN_LICENSE,
    "Er kam mit dem Rad und ging mit dem Hund.": UNKNOWN_LICENSE,
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.train(generate_training_paragraphs(spark))


def test_classifier_is_accurate_and_calibrated_on_held_out_paragraphs(
    spark, classifier
):
    held_out_df = (
        generate_training_paragraphs(spark, count=1500, seed=1)
        .distinct()
        .selectExpr("family AS truth", "text", "text AS id")
    )
    predictions = classifier.classify(held_out_df, ["id", "truth"]).toPandas()
    assert (predictions.family == predictions.truth).mean() > 0.97
    assert (
        predictions.family[predictions.truth == UNKNOWN_LICENSE] != UNKNOWN_LICENSE
    ).mean() <= 0.01
    assert predictions.probability.mean() == pytest.approx(
        (predictions.predicted == predictions.truth).mean(), abs=0.02
    )
    assert sum(
        weight == 0 for row in classifier.weights.values() for weight in row
    ) > 8 * len(classifier.weights)


def test_detects_notices_embedded_in_documents(spark, classifier):
    rows = [
        (n, f"{prose(n, 60)}\n{notice}\n\n{prose(n + 100, 60)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    licenses_df = scan_licenses(documents(spark, rows), classifier)
    assert_same_rows(
        licenses_df.select("doc_id", "license"), enumerate(LICENSE_NOTICES.values())
    )


def test_edge_case_rows(spark, classifier):
    dual_license_text = f"Released under the MIT License.\n{prose(0, 30_000)}\nLicensed under the Mozilla Public License."
    licensed_rows = [
        (1000, dual_license_text),
        (1000, dual_license_text),
        (None, dual_license_text),
    ]
    licenses_df = scan_licenses(
        documents(spark, make_edge_case_rows() + licensed_rows), classifier
    )
    expected = [(doc_id, "", 0) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, "MIT,MPL", 2) for doc_id, _ in licensed_rows
    ]
    assert_same_rows(
        licenses_df.selectExpr("doc_id", "array_join(families, ',')", "n_notices"),
        expected,
    )


def test_sample_matches_keyword_lookup(spark):
    family_by_keyword = {
        "mit license": "MIT",
        "apache": "Apache",
        "gnu": "GPL",
        "by-nc": "CC-BY-NC",
        "rights": "proprietary",
    }
    expected = [
        (
            doc_id,
            next(
                (
                    family
                    for keyword, family in family_by_keyword.items()
                    if f" {keyword}" in text.lower()
                ),
                UNKNOWN_LICENSE,
            ),
        )
        for doc_id, text in load_sample_rows()
    ]
    assert_same_rows(
        queries.document_licenses(spark, get_sample_dir()).select("doc_id", "license"),
        expected,
    )


def test_empty_tables(spark, classifier):
    assert collect_rows(scan_licenses(documents(spark, []), classifier)) == []
    with pytest.raises(ValueError, match="training needs"):
        LicenseClassifier.train(generate_training_paragraphs(spark, count=0))

"""Tests for license detection. The notices are synthetic and worded differently from the training templates."""

import random
import textwrap

import numpy as np
import pandas as pd
import pytest

from doselens.llm.fitting import log_softmax
from doselens.llm.jobs import license_findings
from doselens.llm.license_scan import UNKNOWN, LicenseClassifier, _classes, _examples
from doselens.llm.license_texts import CLAUSES
from tests.llm.made_up import to_multiset, documents, odd_rows, generate_text

HELD_OUT_EXAMPLES = {
    "Our code comes to you under the MIT license, so do as you like.": "MIT",
    "// apache license v2 applies to this folder": "Apache",
    "You may copy this program under the GNU GPL.": "GPL",
    "The library is covered by the GNU Lesser General Public License.": "LGPL",
    "Servers that run it must honour the GNU Affero General Public License": "AGPL",
    "Photo by a reader (CC BY 2.0)": "CC-BY",
    "Photo by a reader (CC BY-SA 3.0)": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NonCommercial 4.0": "CC-BY-NC",
    "© 2031 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnitz Community License, Version 2.0.": UNKNOWN,
    "The general told the public that his license had expired.": UNKNOWN,
    "Er kam mit dem Zug, und alle Plätze waren reserviert.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(16)
    return LicenseClassifier.for_corpus(
        documents(spark, [(i, generate_text(rng, 30)) for i in range(100)])
    )


def test_classifies_paraphrased_notices(spark, classifier):
    results = (
        classifier.scan(documents(spark, enumerate(HELD_OUT_EXAMPLES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.family for row in results] == list(HELD_OUT_EXAMPLES.values())


def test_confirms_each_line_of_wrapped_license_text(spark, classifier):
    text = "Read me\n\n" + textwrap.fill(CLAUSES["MIT"][0], 70)
    result = classifier.scan(documents(spark, [(1, text)])).first()
    confirmed = {
        finding.paragraph: finding.family
        for finding in result.findings
        if finding.confirmed
    }
    assert confirmed == {2: "MIT", 3: "MIT", 4: "MIT"}


def test_confidence_is_calibrated_with_unseen_licenses(classifier):
    examples = _examples(
        [], ["Frobnitz Public License", "Open Sesame Licence"], random.Random(17)
    )
    probabilities = np.exp(
        log_softmax(classifier.scores([text.encode() for text, _ in examples]))
    )
    accuracy = (probabilities.argmax(axis=1) == _classes(examples)).mean()
    assert accuracy > 0.97
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.02)


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark, classifier):
    rows = [*odd_rows(), (9, odd_rows()[3][1] + " All rights reserved.")]
    result_df = classifier.scan(documents(spark, rows)).selectExpr(
        "doc_id", "family", "findings.paragraph"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *((doc_id, UNKNOWN, []) for doc_id, _ in odd_rows()),
            (9, "proprietary", [7999]),
        ]
    )
    empty_df = documents(spark, [])
    assert LicenseClassifier.for_corpus(empty_df).scan(empty_df).count() == 0


def test_license_findings_match_notices_in_sample_corpus(spark, medium_dir):
    keyword_to_family = {
        "BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "Apache": "Apache",
        "MIT Lic": "MIT",
        "All rights": "proprietary",
    }
    texts = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").text
    expected = (
        texts.str.extract(f"({'|'.join(keyword_to_family)})")[0]
        .map(keyword_to_family)
        .fillna(UNKNOWN)
    )
    assert (
        dict(license_findings(spark, medium_dir).select("doc_id", "family").collect())
        == expected.to_dict()
    )

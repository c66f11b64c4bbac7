"""Test license detection and the classifier on held-out text. All notices are synthetic."""

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import edge_case_rows, corpus, load_texts_by_id, random_text
from tests.support import assert_same_tuples, get_dataset_dir, rows
from tillhouse.llm import license_model, license_notices, licenses, queries
from tillhouse.sources.tables import read_table

HELD_OUT_NOTICES = {
    "Our toolkit may be used under the terms of the MIT licence, see COPYING.": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "You can redistribute it under the terms of the GNU General Public License.": "GPL",
    "You can redistribute it under the terms of the GNU Lesser General Public License.": "LGPL",
    "Photos are shared under a Creative Commons Attribution-ShareAlike 3.0 licence.": "CC-BY-SA",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": "CC-BY-NC",
    "Use of this source code is permitted under a BSD-style license.": "BSD",
    "© 2019 Example Ltd. All Rights Reserved.": "proprietary",
    f"{random_text(1, 300)} Released under the MIT License. {random_text(2, 300)}": "MIT",
    "This font is licensed under the Quillfeather Open License.": "unknown",
    "He got his driving license while at MIT.": None,
    "The prisoners were kept under the general public's eye.": None,
    "Ich fahre mit dem Rad und mit der Bahn.": None,
    "The Apache lived on land that was reserved for them.": None,
}


def test_classifier_is_accurate_and_calibrated_on_held_out_examples(frame):
    held_out = set(license_notices.generate_labelled_examples(60, seed=1))
    held_out -= set(license_notices.generate_labelled_examples())
    prediction_col = licenses.classify(F.col("text"), licenses.standard_model()).alias(
        "found"
    )
    predictions_df = (
        frame("text string, truth string", *held_out)
        .coalesce(1)
        .select("truth", prediction_col)
    )
    outcomes = rows(
        predictions_df.selectExpr("truth = found.label", "found.probability")
    )
    is_correct, probability = np.array(outcomes).T
    assert (
        is_correct.mean() > 0.93 and abs(is_correct.mean() - probability.mean()) < 0.03
    )


def test_classifies_unseen_phrasings(spark):
    actual = rows(
        licenses.detect_licenses(corpus(spark, enumerate(HELD_OUT_NOTICES))),
        "doc_id",
        "license",
    )
    assert actual == list(enumerate(HELD_OUT_NOTICES.values()))


def wrapped_headers():
    """Yield (header, family) pairs wrapped at 72 columns, breaking after each word in turn."""
    grants = {
        "LGPL": "under the terms of the GNU Lesser General Public License.",
        "AGPL": "under the terms of the GNU Affero General Public License.",
        "GPL": "under the terms of the GNU General Public License.",
        "CC-BY-NC": "under a Creative Commons Attribution-NonCommercial licence.",
        "MIT": "under the MIT License.",
    }
    for family, grant in grants.items():
        for shift in range(18):
            text = f"You {'may ' * shift}use it {grant}"
            lines = textwrap.wrap(
                text, 72, initial_indent=" * ", subsequent_indent=" * "
            )
            yield ("\n", "\r\n")[shift % 2].join(lines), family


def test_detects_notices_regardless_of_line_wrapping(spark):
    texts, families = zip(*wrapped_headers())
    actual = rows(
        licenses.detect_licenses(corpus(spark, enumerate(texts))), "doc_id", "families"
    )
    assert actual == [(doc_id, [family]) for doc_id, family in enumerate(families)]


def test_notices_on_separate_lines_are_not_merged(spark):
    copyright_line = (
        "Copyright 2020 Example Ltd and its contributors. All rights reserved"
    )
    texts = [
        f"{copyright_line}{sep}Released under the MIT License."
        for sep in ("\n", ".\n", "\n#\n# ")
    ]
    actual = rows(licenses.detect_licenses(corpus(spark, enumerate(texts))), "families")
    assert actual == [(["MIT", "proprietary"],)] * len(texts)


def test_prediction_requires_matching_template(spark):
    docs = corpus(
        spark, [(1, "Released under the MIT License."), (2, "All rights reserved.")]
    )
    result_df = licenses.detect_licenses(
        docs, templates={"unknown": ["released under"], "MIT": ["expat terms"]}
    )
    assert rows(result_df, "doc_id", "license") == [(1, "unknown"), (2, None)]


def test_lists_all_notices_in_long_document(spark):
    lines = [
        "Licensed under the Zork License.",
        *[random_text(1, 50)] * 2000,
        "All rights reserved.",
    ]
    ((_, license_, families, notices),) = rows(
        licenses.detect_licenses(corpus(spark, [(1, "\n".join(lines))]))
    )
    assert (license_, families) == ("proprietary", ["proprietary", "unknown"])
    assert [(notice.paragraph, notice.text) for notice in notices] == [
        (0, lines[0]),
        (2001, lines[-1]),
    ]


def test_edge_case_rows_have_no_notices(spark):
    expected = [(doc_id, None, [], []) for doc_id, _ in edge_case_rows()]
    assert_same_tuples(
        rows(licenses.detect_licenses(corpus(spark, edge_case_rows()))), expected
    )
    assert rows(licenses.detect_licenses(corpus(spark, []))) == []


def test_fit_respects_max_features_and_rejects_too_few_examples():
    model = license_model.fit(
        license_notices.generate_labelled_examples(), 300, max_features=50
    )
    assert len(model.weights) == 50
    with pytest.raises(ValueError, match="too few"):
        license_model.fit([(None, "MIT"), ("text", None)])


def test_plan_has_no_python_udf_or_shuffle(spark):
    result_df = licenses.detect_licenses(
        read_table(spark, get_dataset_dir("sf0.001"), "documents")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "from_json")
    )


def test_detects_all_corpus_notices_without_false_positives(spark):
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            [family for family, phrase in phrase_by_family.items() if phrase in text],
        )
        for doc_id, text in sorted(load_texts_by_id("sf0.1").items())
    ]
    result_df = queries.document_licenses(spark, get_dataset_dir("sf0.1"))
    assert rows(result_df, "doc_id", "families") == expected

"""Tests for license detection. All input files are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from creditloom.llm.license_texts import ALL_RIGHTS_RESERVED, STANDARD_LICENSE_TEXTS
from creditloom.llm.licenses import UNKNOWN_LICENSE, match_templates, scan_licenses
from creditloom.llm.queries import read_table
from creditloom.runtime.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm.samples import prose, read_docs, table

pytestmark = pytest.mark.usefixtures("only_built_ins")

FILES_SCHEMA = "doc_id bigint, path string, text string"
TEMPLATES_SCHEMA = "license string, text string"


def format_as_comment(text, prefix):
    return "".join(f"{prefix} {line}\n" for line in textwrap.wrap(text, 70))


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [*STANDARD_LICENSE_TEXTS.items(), ("MIT", "The MIT License")]
    notices = [
        "under the mit licence",
        STANDARD_LICENSE_TEXTS["GPL-3.0"][:-30] + " foo foo 3.1.4",
        "rights, rights: all",
    ]

    def count_terms(text):
        tokens = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    def vectorize(text):
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = len(
                {
                    name
                    for name, template_text in templates
                    if term in count_terms(template_text)
                }
            )
            weights[term] = (1 + math.log(count)) * (
                1 + math.log((1 + len(STANDARD_LICENSE_TEXTS)) / (1 + doc_freq))
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [(name, vectorize(text)) for name, text in templates]
    expected = []
    for notice_id, notice_vector in enumerate(map(vectorize, notices)):
        cosine, name = max(
            (sum(w * vector.get(term, 0) for term, w in notice_vector.items()), name)
            for name, vector in template_vectors
        )
        expected.append((notice_id, name, round(cosine, 9)))
    notices_df = table(spark, "notice bigint, text string", enumerate(notices))
    assert_same_rows(
        match_templates(
            notices_df,
            table(spark, TEMPLATES_SCHEMA, templates),
            Scratch(spark, "test"),
        ),
        expected,
    )


def test_inline_notice_takes_precedence_over_nearest_license_file(
    spark, without_auto_broadcast
):
    bsd_source = (
        "// Copyright Example Ltd. All rights reserved.\n//\n"
        + format_as_comment(STANDARD_LICENSE_TEXTS["BSD-3-Clause"], "//")
    )
    gpl_source = (
        "/*\n"
        + format_as_comment(STANDARD_LICENSE_TEXTS["GPL-2.0"], " *")
        + " */\nint x;"
    )
    cases = [
        (
            "LICENSE",
            "Copyright Example Ltd\n\n" + textwrap.fill(STANDARD_LICENSE_TEXTS["MIT"]),
            "MIT",
            None,
        ),
        ("main.py", "print(1)", "MIT", "LICENSE"),
        ("src/license.py", "check(1)", "MIT", "LICENSE"),
        ("src/deep/er/util.py", None, "MIT", "LICENSE"),
        ("src/gpl.c", gpl_source, "GPL-2.0", None),
        ("src/bsd.cc", bsd_source, "BSD-3-Clause", None),
        (
            "src/tagged.rs",
            "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
            "MPL-2.0",
            None,
        ),
        (
            "vendor/COPYING.txt",
            STANDARD_LICENSE_TEXTS["BSD-2-Clause"],
            "BSD-2-Clause",
            None,
        ),
        ("vendor/lib/a.c", "", "BSD-2-Clause", "vendor/COPYING.txt"),
        (
            "vendored/b.c",
            "A driving licence is a permission to drive.",
            "MIT",
            "LICENSE",
        ),
        ("dual/LICENSE-ISC", STANDARD_LICENSE_TEXTS["ISC"], "ISC", None),
        (
            "dual/LICENSE-APACHE",
            STANDARD_LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            None,
        ),
        ("dual/x.c", "x", "Apache-2.0", "dual/LICENSE-APACHE"),
        ("secret/licence.md", "Ask our lawyers.", UNKNOWN_LICENSE, None),
        ("secret/plan.txt", "x" * 100_000, UNKNOWN_LICENSE, "secret/licence.md"),
        (
            "book.txt",
            f"{prose(1, 30_000)} Shared under CC BY-NC 4.0 license. {prose(2)}",
            "CC-BY-NC-4.0",
            None,
        ),
        (None, "(c) Example Ltd. All rights reserved.", ALL_RIGHTS_RESERVED, None),
        (None, None, None, None),
    ]
    indexed_cases = [
        *enumerate(cases),
        (1, cases[1]),
        (None, cases[4]),
        (None, cases[8]),
    ]
    files_df = table(
        spark,
        FILES_SCHEMA,
        [(doc_id, path, text) for doc_id, (path, text, *_) in indexed_cases],
        clashing=True,
    )
    expected = [
        (doc_id, path, name, inherited_from)
        for doc_id, (path, _, name, inherited_from) in indexed_cases
    ]
    assert_same_rows(scan_licenses(files_df).drop("similarity"), expected)


def test_empty_input_or_templates(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).isEmpty()
    result_df = scan_licenses(
        table(spark, FILES_SCHEMA, [(1, "a", "MIT License")]),
        table(spark, TEMPLATES_SCHEMA, []),
    )
    assert_same_rows(result_df, [(1, "a", None, None, None)])


def test_detects_all_license_notices_in_sample_data(spark, sample_dir):
    license_by_keyword = {
        "GNU": "GPL-3.0",
        "Apache": "Apache-2.0",
        "MIT L": "MIT",
        "BY-NC": "CC-BY-NC-4.0",
        "rights res": ALL_RIGHTS_RESERVED,
    }
    docs = read_docs(sample_dir)
    expected = [
        (
            doc.doc_id,
            next(
                (
                    name
                    for keyword, name in license_by_keyword.items()
                    if keyword in doc.text
                ),
                None,
            ),
        )
        for doc in docs
    ]
    files_df = read_table(spark, sample_dir, "documents").withColumn(
        "path", F.lit(None)
    )
    assert_same_rows(scan_licenses(files_df).select("doc_id", "license"), expected)

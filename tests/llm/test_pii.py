"""All addresses, numbers, handles and credentials in this module are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import pytest

from creditloom.llm import queries
from creditloom.llm.bootstrap import BootstrapSettings
from creditloom.llm.pii import find_personal_data, redact_personal_data
from tests.compare import assert_same_rows, to_rows
from tests.llm.samples import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    read_docs,
)

pytestmark = pytest.mark.usefixtures("only_built_ins")


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def expected_pii_spans(text):
    return [
        [kind, *match.span()]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def count_discovered_values(spark, docs, settings):
    text_by_id = {doc.doc_id: doc.text for doc in docs}
    rows = to_rows(find_personal_data(documents(spark, docs), settings))
    spans = [
        (doc_id, span)
        for doc_id, doc_spans in rows
        for span in doc_spans
        if span["kind"] == "identifier"
    ]
    return Counter(
        text_by_id[doc_id][span["start"] : span["end"]] for doc_id, span in spans
    )


def test_detectors_match_reference_regexes_on_edge_cases(spark, without_auto_broadcast):
    rng = random.Random(0)
    fragments = [
        *"a1..@@+- (_é😀\n",
        "0",
        "255",
        "256",
        "0001",
        "x@y.z",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)),
        "a@b.c_d@e.f 999.1.2.3.4 1.2.3.4.5.6.7.8 4111-1111-1111-1112 4111111111111111@example.com",
        "1 " * 50_000,
        "7" * 3000,
        "+1" + "(" * 50_000,
        "ü 10.0.0.1 " * 20_000,
    ]
    docs = [
        *(Doc(n, text) for n, text in enumerate(texts)),
        *[Doc(None, "to a@example.org")] * 2,
        *make_edge_case_docs(),
    ]
    rows = to_rows(
        find_personal_data(documents(spark, docs), BootstrapSettings(rounds=1))
    )
    detector_rows = [
        (
            n,
            [
                [s["kind"], s["start"], s["end"]]
                for s in spans
                if s["kind"] != "identifier"
            ],
        )
        for n, spans in rows
    ]
    assert_same_rows(
        detector_rows, [(doc.doc_id, expected_pii_spans(doc.text)) for doc in docs]
    )
    assert {span[0] for _, spans in detector_rows for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_bootstrap_rounds_discover_identifiers_from_seed_contexts(spark):
    handles = [f"handle_{n}" for n in range(5)]
    texts = [
        *(f"Please reach me at user{n}@example.org today." for n in range(20)),
        *(f"Please reach me at {handle} today." for handle in handles),
        *(f"Badge: {handle}" for handle in handles),
        "Badge: ZK-55-0192",
        *(f"Most of the user{n}@example.org" for n in range(20)),
        "Most of the 1990s-era",
        "Most of the time, most of the people use ISO-8859-1. " * 200,
    ]
    docs = [Doc(n, text) for n, text in enumerate(texts)]
    assert count_discovered_values(spark, docs, BootstrapSettings(rounds=1)) == Counter(
        handles * 2
    )
    assert count_discovered_values(spark, docs, BootstrapSettings()) == Counter(
        [*handles * 2, "ZK-55-0192"]
    )


def test_named_fields_seed_discovery_of_unlabelled_values(spark):
    keys = [f"k{n}x9f3a7c" for n in range(4)]
    texts = [
        *(f'Set token = "{key}" first.' for key in keys),
        "My token k9x9f3a7c stopped working.",
        f"It was {keys[0]}, I think.",
        '{"API_KEY": "made-up-0001"}',
        "Passport no.: X0000000",
        "password: 123456",
        *(
            "Some 123456 people came.",
            "secret = read_secret",
            "The notsecret: 2020-2021",
            "A secret 1990s-era plan.",
        ),
    ]
    docs = [Doc(n, text) for n, text in enumerate(texts)]
    seeds = [*keys, "made-up-0001", "X0000000", "123456"]
    assert count_discovered_values(spark, docs, BootstrapSettings(rounds=0)) == Counter(
        seeds
    )
    assert count_discovered_values(spark, docs, BootstrapSettings()) == Counter(
        [*seeds, "k9x9f3a7c", keys[0]]
    )
    assert (
        count_discovered_values(spark, docs, BootstrapSettings(field_names=()))
        == Counter()
    )


def test_redaction_replaces_only_pii_spans(spark):
    expected_redactions = {
        "😀 a@example.org, é 192.0.2.1 or +1 (202) 555-0100": "😀 [EMAIL], é [IP] or [PHONE]",
        "x4111111111111111@example.com paid with 4111 1111 1111 1111.": "[EMAIL] paid with [CARD].",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "ü 10.0.0.1 " * 20_000: "ü [IP] " * 20_000,
    }
    clean_docs = [
        *make_edge_case_docs(),
        Doc(1, "4111 1111 1111 1112 and 300.1.1.1", n_chars=7),
    ]
    docs = [
        *clean_docs,
        *(Doc(doc_id, text) for text in expected_redactions for doc_id in (1, 1, None)),
    ]
    redacted_docs = [
        Doc(doc_id, text, n_chars=len(text))
        for text in expected_redactions.values()
        for doc_id in (1, 1, None)
    ]
    assert collect_docs(redact_personal_data(documents(spark, docs))) == Counter(
        clean_docs + redacted_docs
    )


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc):
        spans = expected_pii_spans(doc.text)
        token_spans = [
            ["identifier", *match.span()]
            for match in re.finditer("(?i)[0-9a-f]{40}", doc.text or "")
        ]
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialize_spans(spans).encode()).hexdigest(),
            serialize_spans(spans + token_spans),
        )

    assert_same_rows(
        queries.personal_data(spark, sample_dir),
        [build_expected_row(doc) for doc in read_docs(sample_dir)],
    )

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.mixing import (
    MixSettings,
    allocate_copies,
    sample_mix,
    weights_by_source,
)
from tests.compare import assert_same_rows, to_rows
from tests.llm.samples import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    read_docs,
    split_words,
)


def expected_targets(docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sizes.total() - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, targets | capped
        capped |= newly_capped


def assert_meets_targets(allocation_df, docs):
    sizes, targets = expected_targets(docs)
    rows = to_rows(
        allocation_df.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )
    )
    expected = [
        (
            d.doc_id,
            d.source,
            len(split_words(d.text)),
            sizes[d.source],
            targets[d.source],
        )
        for d in docs
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    for source, target in targets.items():
        source_allocations = [
            (size, copies)
            for _, row_source, size, _, _, copies in rows
            if row_source == source
        ]
        max_doc_size = max(
            len(split_words(doc.text)) * n
            for doc, n in Counter(docs).items()
            if doc.source == source
        )
        assert (
            abs(sum(size * copies for size, copies in source_allocations) - target)
            <= max_doc_size / 2 + 1e-6
        )
        assert all(0 <= copies <= 2 for _, copies in source_allocations)


def make_sized_docs(count, source, first_id=0):
    rng = random.Random(source)
    sizes = (int(rng.lognormvariate(4, 1)) for _ in range(count))
    return [
        Doc(first_id + n, "w " * size, "de" if n % 2 else "en", source)
        for n, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def docs():
    sized_docs = [
        *make_sized_docs(900, "hot"),
        *make_sized_docs(9, "Zebra", 1000),
        *make_sized_docs(300, "éa", 2000),
        *make_sized_docs(700, None, 3000),
    ]
    return [*sized_docs, Doc(1, "", source="blank"), *make_edge_case_docs()]


def test_source_allocations_are_within_half_a_document_of_target(spark, docs):
    assert_meets_targets(
        allocate_copies(documents(spark, docs), queries.TRAINING_MIX), docs
    )


def test_sample_matches_allocation_regardless_of_partitioning(spark, docs):
    expected_copies = Counter()
    for doc_id, source, *_, copies in to_rows(
        allocate_copies(documents(spark, docs), queries.TRAINING_MIX)
    ):
        expected_copies[doc_id, source] += copies
    shuffled_df = (
        documents(spark, docs[::-1])
        .repartition(7)
        .withColumn("Copy", F.lit("replaced"))
    )
    sampled_df = sample_mix(shuffled_df, queries.TRAINING_MIX)
    assert (
        Counter((doc.doc_id, doc.source) for doc in collect_docs(sampled_df).elements())
        == expected_copies
    )
    assert_same_rows(sampled_df.select("copy").distinct(), [(1,), (2,)])


def test_sampling_rates_match_inclusion_probabilities(spark):
    mix = MixSettings(
        weights_by_source({"a": 1}),
        scale=0.4,
        preference="if(row.lang = 'de', 1, NULL)",
        seed=5,
    )
    rows = to_rows(
        allocate_copies(
            documents(
                spark, make_sized_docs(4000, "a") + make_sized_docs(10, "unnamed", 5000)
            ),
            mix,
        )
    )
    probabilities = []
    for parity in (0, 1):
        mean_inclusion, mean_copies = np.mean(
            [row[-2:] for row in rows if row[1] == "a" and row[0] % 2 == parity], axis=0
        )
        assert mean_copies == pytest.approx(mean_inclusion, abs=0.035)
        probabilities.append(mean_inclusion)
    assert probabilities[1] > probabilities[0] + 0.2
    assert not any(row[-1] for row in rows if row[1] == "unnamed")


def test_allocates_max_copies_when_budget_exceeds_capacity(spark):
    mix = MixSettings(weights_by_source({None: 5}, others=1), scale=9, max_copies=3)
    allocation_df = allocate_copies(
        documents(spark, make_sized_docs(5, "a") + make_sized_docs(5, None)), mix
    )
    assert to_rows(allocation_df.select("copies")) == [(3,)] * 10


def test_empty_input(spark):
    assert allocate_copies(documents(spark, []), queries.TRAINING_MIX).isEmpty()


def test_source_mix_query_meets_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(mix_df, read_docs(sample_dir))
    assert mix_df.filter("taken <> copies * size").isEmpty()

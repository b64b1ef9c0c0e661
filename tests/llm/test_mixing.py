"""Check mixture targets against a reference allocation and thresholds against a sort by hash."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, recorded_work, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS
from tonegauge.llm.mixing import Mixture, cycled_weights, fixed_weights


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 4000 + ["a", "B", "é", "😀", "￮", None] * 300 + ["tiny"] * 3
    rows = [(i, "w\n" * rng.randrange(40), source) for i, source in enumerate(sources)]
    rows += [
        (-1, None, "blank"),
        (-2, " ", "blank"),
        (-3, "w " * 9000, "a"),
        (None, "w", "B"),
    ]
    extra_columns = (
        f"7 AS `{name}`" for name in (*CONFLICTING_COLUMNS, "epoch", "target")
    )
    return create_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).selectExpr("*", *extra_columns)


def reference_targets(sizes, budget, max_epochs):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (budget * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = max_epochs * sizes[source]
            del weights[source]


def test_each_source_samples_hash_ordered_prefix_closest_to_target(spark, docs):
    with recorded_work(spark) as execution:
        mixture = Mixture(docs, cycled_weights([3, 1, 2]), budget=1.5, max_epochs=2)
        sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
        rows = mixture.allocation().orderBy(sampling_hash).collect()
        mixed_df = mixture.documents()
        copies_by_doc = dict(
            collect_sorted_rows(mixed_df.groupBy("doc_id").agg(F.max("epoch")))
        )
    assert not any(
        kind in node
        for node in execution.nodes
        for kind in ("Python", "Pandas", "Arrow")
    )
    assert copies_by_doc == {row.doc_id: row.n_copies for row in rows if row.n_copies}
    assert (
        sorted(mixed_df.columns) == sorted(docs.columns) and len(rows) == docs.count()
    )

    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes, 1.5, 2).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        prefix_sums = [0]
        for row in source_rows * 2:
            prefix_sums.append(prefix_sums[-1] + row.size)
        min_error = min(abs(total - target) for total in prefix_sums)
        assert abs(sum(row.taken for row in source_rows) - target) == pytest.approx(
            min_error
        )
        n_copies = [row.n_copies for row in source_rows]
        assert n_copies == sorted(n_copies, reverse=True) and n_copies[0] <= 2


def test_smaller_budget_selects_subset_of_larger_budget(docs):
    weights = fixed_weights({"hot": 4, "a": 1})
    mixed_dfs = [
        Mixture(docs.union(docs), weights, budget).documents() for budget in (0.1, 0.3)
    ]
    small, large = (
        set(collect_sorted_rows(df.select("source", "doc_id"))) for df in mixed_dfs
    )
    assert small < large and {source for source, _ in large} == {"hot", "a"}

import re
from collections import Counter, defaultdict

import pytest

from fareloom.llm import mixing, queries
from fareloom.llm.mixing import (
    Curriculum,
    Schedule,
    mix_sources,
    plan_mix,
    allocate_by_weight,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)

UNIFORM_CURRICULUM = Curriculum(lambda index, source: Schedule((1,)), budget=1.5)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_query_meets_source_targets_within_half_a_document(spark, medium_data):
    mix_df = queries.source_mix(spark, medium_data)
    assert not re.search("Python|Arrow|ExistingRDD", get_physical_plan(mix_df))
    by_id = {row.doc_id: row for row in mix_df.collect()}
    by_source = defaultdict(list)
    for doc_id, text, source in stored(
        medium_data, "documents", "doc_id", "text", "source"
    ):
        assert by_id[doc_id].size == len(split_words(text))
        by_source[source].append(by_id.pop(doc_id))
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            row.taken == row.size * len(row.positions) <= 2 * row.size for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert not by_id


def test_allocation_redistributes_excess_over_caps():
    assert allocate_by_weight(100, [3, 1, 2], [10, 100, 50]) == pytest.approx(
        [10, 40, 50]
    )
    assert allocate_by_weight(100, [1, 1], [0, 30]) == [0, 30]


def test_mix_follows_schedules_throughout_training(spark):
    schedules = {
        "early": Schedule((2, 0)),
        "late": Schedule((0, 0, 4)),
        None: Schedule((1,)),
    }
    expected_cdfs = {
        "early": lambda t: 2 * t - t * t,
        "late": lambda t: max(0, 2 * t - 1) ** 2,
        None: lambda t: t,
    }
    rows = [(n, generate_text(5, n), None, list(schedules)[n % 3]) for n in range(600)]
    curriculum = Curriculum(lambda index, source: schedules[source])
    mix = to_tuples(
        mix_sources(make_documents_df(spark, rows), curriculum, "at").select(
            "at", "source"
        )
    )
    assert [position for position, _ in mix] == sorted(position for position, _ in mix)
    for progress in (0.1, 0.45, 0.7, 1.0):
        counts = Counter(source for position, source in mix if position <= progress)
        assert all(
            abs(counts[source] - 200 * expected_cdfs[source](progress)) <= 1
            for source in schedules
        )


def test_sources_are_indexed_in_code_point_order_with_nulls_last(spark):
    calls = []
    sources = ["", "B", "a", "é", "Ａ", "🚕", None]
    docs_df = make_documents_df(
        spark, [(n, "word", None, source) for n, source in enumerate(sources[::-1])]
    )
    plan_df = plan_mix(
        docs_df, Curriculum(lambda *args: calls.append(args) or Schedule((1,)))
    )
    assert calls == list(enumerate(sources))
    assert to_tuples(plan_df.select("taken")) == [(1,)] * len(sources)


def test_plan_ignores_partitioning_and_matches_mix_on_edge_cases(spark, configure):
    rows = [
        *make_edge_case_rows(),
        (1, "", None, "wordless"),
        *[(2, "again and again", None, "hot")] * 5,
    ]
    rows += [(n, generate_text(n, n), None, "hot") for n in range(10, 300)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    plan = plan_mix(docs_df, UNIFORM_CURRICULUM).collect()
    assert len(plan) == len(rows)
    assert all(row.positions == [] for row in plan if row.size == 0)

    mix_df = mix_sources(docs_df, UNIFORM_CURRICULUM)
    assert mix_df.columns == docs_df.columns
    copies = [(row.doc_id, len(split_words(row.text))) for row in mix_df.collect()]
    assert_same_rows(
        copies, [(row.doc_id, row.size) for row in plan for _ in row.positions]
    )
    configure("spark.sql.shuffle.partitions", "17")
    assert_same_rows(
        plan_mix(make_documents_df(spark, rows[::-1], 5), UNIFORM_CURRICULUM),
        [tuple(row) for row in plan],
    )


def test_heavily_duplicated_row_is_spread_across_training_without_losing_copies(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "ROWS_PER_RUN", 30)
    rows = [(n, generate_text(3, n)) for n in range(400)] + [
        (None, "again and again")
    ] * 200
    two_epochs = Curriculum(UNIFORM_CURRICULUM.schedule_of, budget=2)
    mix = to_tuples(
        mix_sources(make_documents_df(spark, rows), two_epochs).select("doc_id", "text")
    )
    assert Counter(mix) == Counter(2 * rows)
    assert all(
        40 < mix[start : start + 200].count(rows[-1]) < 95
        for start in range(0, 1200, 200)
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        plan_mix(docs_df, UNIFORM_CURRICULUM).count()
        == mix_sources(docs_df, UNIFORM_CURRICULUM).count()
        == 0
    )


def test_rejects_too_many_sources_and_invalid_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mix(
            make_documents_df(spark, [(n, "word", None, str(n)) for n in range(3)]),
            UNIFORM_CURRICULUM,
        )
    for weights in ((), (0, 0), (1, -1)):
        with pytest.raises(ValueError):
            Schedule(weights)

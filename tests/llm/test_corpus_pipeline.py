from collections import Counter

import corpus_pipeline
from fareloom.workspace import materialize_as_parquet
from tests.compare import to_tuples
from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(200, n, languages[n % 3]), languages[n % 3], f"s{n % 2}")
        for n in range(60)
    ]
    injected_rows = [
        (100, "12 + 34"),
        (101, *clean_rows[0][1:]),
        (102, perturb_text(clean_rows[1][1], 1, 0)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *injected_rows, *make_edge_case_rows()])
    )
    input_columns = docs.columns
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == input_columns
        docs = materialize_as_parquet(stage(spark, docs, ""), name)
        docs_to_count = docs.filter("piece = 0") if name == "best_fit_packing" else docs
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in to_tuples(docs_to_count.select("doc_id"))
        )

    identified, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage.values()
    assert identified.keys() >= {*range(60), 101, 102, 9005}
    assert not identified.keys() & {100, 9001, 9002, 9003}
    assert identified - exact_deduped == {0: 1, 9007: 1, None: 1}
    assert exact_deduped - near_deduped == {102: 1}
    assert mixed.keys() <= near_deduped.keys()
    assert max(mixed.values()) > 1
    assert packed == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(result.columns)
    assert result.count() == 0

import statistics
import zlib

import numpy as np
import pytest

from fareloom.llm import queries
from fareloom.llm.language_id import (
    TrainingConfig,
    fit_temperature,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(30, n, lang), lang) for n in range(40) for lang in SYLLABLES
]
TRAINING_ROWS += [
    (100, None, "silent"),
    (101, "12 + 3", "silent"),
    (None, generate_text(30, 1), "xa"),
]
TRAINING_ROWS += make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, TRAINING_ROWS))
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_data):
    lang_by_id = dict(stored(medium_data, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = statistics.fmean(
        row.lang_pred == lang_by_id[row.doc_id] for row in held_out
    )
    assert accuracy > 0.98
    assert statistics.fmean(row.score for row in held_out) == pytest.approx(
        accuracy, abs=0.05
    )


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    mixed_text = f"{generate_text(10, 1, 'xa')} {generate_text(50_000, 1, 'xc')}"
    rows = [(1, None, "xa"), (2, ""), (3, "42 🚕 ?!"), (4, mixed_text, "xa")]
    rows += [(None, generate_text(9, "new", "xb").upper())] * 2
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = to_tuples(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "xc"),
        (None, "xb"),
        (None, "xb"),
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )

    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(4, "mine"), (None, "mine"), (None, "mine")],
    )
    assert filter_by_language(docs_df, model, languages=["xc"]).count() == 1


def test_model_ignores_row_order_and_partitioning_and_is_sparser_with_higher_l1(
    spark, model
):
    assert model.languages == ("xa", "xb", "xc")
    docs_df = make_documents_df(spark, TRAINING_ROWS[::-1], n_partitions=2)
    assert np.array_equal(fit_language_model(docs_df).weights, model.weights)
    sparse_model = fit_language_model(docs_df, TrainingConfig(l1=0.3))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "words")]), fit_language_model(empty_df)
    )
    assert to_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]

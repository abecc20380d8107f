import numpy as np
import pytest

from marketlake.llm import queries
from marketlake.llm.classifier import (
    TrainingConfig,
    fit_quality_classifier,
    grade_documents,
    filter_by_grade,
)
from marketlake.llm.ordinal import Features, OrdinalModel
from marketlake.llm.tables import CLEAN_GRADE, read_label_grades, read_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import get_final_plan, rows_of, table, collect_sorted_values

RATINGS_SCHEMA = "doc_id bigint, grade int"
# Synthetic marker words that identify a document's grade.
MARKER_WORDS_BY_GRADE = {1: "dreadful", 3: "middling", 5: "splendid"}


@pytest.fixture(scope="module")
def model(spark):
    grades = [list(MARKER_WORDS_BY_GRADE)[doc_id % 3] for doc_id in range(240)]
    rows = [
        (doc_id, f"{generate_text(doc_id)} {MARKER_WORDS_BY_GRADE[grade]}")
        for doc_id, grade in enumerate(grades)
    ]
    ratings = [*enumerate(grades), (0, 1), (1, None), (None, 5), (10**9, 2), (9000, 1)]
    return fit_quality_classifier(
        documents(spark, [*rows, rows[0], *make_edge_case_rows()]),
        table(spark, RATINGS_SCHEMA, *ratings),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(7)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    values = rng.normal(size=(20_000, 3))
    grades = thresholds.searchsorted(values @ weights + rng.logistic(size=len(values)))
    features = Features(len(values), *np.nonzero(values), values.ravel())
    model = OrdinalModel.fit(features, np.arange(3), grades, penalty=0.01)
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_grades_unseen_documents_using_full_text(spark, model):
    rows = [
        (grade, f"{generate_text(-grade, 200)} {marker.upper()}!")
        for grade, marker in MARKER_WORDS_BY_GRADE.items()
    ]
    rows.append((0, f"{generate_text('long', 60)} " * 3_000 + "dreadful"))
    graded_rows = rows_of(
        grade_documents(documents(spark, rows), model, wanted_grade=3)
    )
    assert [
        (round(expected_grade), kept) for _, expected_grade, _, kept in graded_rows
    ] == [
        (1, False),
        (1, False),
        (3, True),
        (5, True),
    ]
    assert list(model.grades) == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]


def test_grades_edge_cases_and_rejects_documents_without_words(spark, model):
    graded_table = grade_documents(
        documents(spark, make_edge_case_rows()), model, 1
    ).toArrow()
    expected = sort_rows(
        (doc_id, bool(split_words(text))) for doc_id, text in make_edge_case_rows()
    )
    assert rows_of(graded_table, "doc_id", "kept") == expected
    assert all(
        1 <= grade <= 5
        for grade in collect_sorted_values(graded_table, "expected_grade")
    )


def test_filter_by_grade_preserves_schema_without_shuffle(spark, model):
    rows = [
        (grade, f"{generate_text(-grade)} {marker}")
        for grade, marker in MARKER_WORDS_BY_GRADE.items()
    ]
    input_df = documents(spark, rows).checkpoint()
    filtered_df = filter_by_grade(input_df, model, 5)
    assert (filtered_df.dtypes, collect_sorted_values(filtered_df, "doc_id")) == (
        input_df.dtypes,
        [5],
    )
    plan = get_final_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_training_set_single_example_and_empty_input(spark):
    input_df = documents(spark, [(1, "a"), (2, "b")])
    ratings_df = table(spark, RATINGS_SCHEMA, (1, 4), (2, 5))
    untrained_model = fit_quality_classifier(documents(spark, []), ratings_df)
    assert rows_of(grade_documents(input_df, untrained_model, 2)) == [
        (1, None, None, True),
        (2, None, None, True),
    ]
    single_example_model = fit_quality_classifier(
        input_df, ratings_df, TrainingConfig(max_examples=1)
    )
    assert len(single_example_model.grades) == 1
    assert collect_sorted_values(
        grade_documents(input_df, single_example_model, 4), "tail_probability"
    ) == [1, 1]
    assert grade_documents(documents(spark, []), single_example_model, 4).isEmpty()


def test_classifies_held_out_sample_documents(spark, market):
    corpus_df = read_table(spark, market.folder, "documents")
    ratings_df = read_label_grades(spark, market.folder)
    model = fit_quality_classifier(corpus_df, ratings_df.filter("doc_id % 4 > 0"))
    graded_df = grade_documents(corpus_df, model, CLEAN_GRADE).join(
        ratings_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    grades, kept = np.array(rows_of(graded_df, "grade", "kept")).T
    assert (
        kept[grades == CLEAN_GRADE].mean() > 0.95
        and kept[grades < CLEAN_GRADE].mean() < 0.15
    )


def test_query_grades_every_document(spark, small_market):
    graded_df = queries.quality_grades(spark, small_market.folder)
    assert collect_sorted_values(graded_df.dropna(), "doc_id") == list(range(200))

"""Grade document quality with an ordinal model trained on a bounded sample of labeled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    xxhash64,
)

from marketlake.functions.literals import ColumnOrName
from marketlake.llm.batches import (
    lengths_to_offsets,
    boundaries_to_run_ids,
    slice_batches,
    compute_text_slices,
)
from marketlake.llm.ordinal import Features, OrdinalModel
from marketlake.llm.tables import write_staging_table
from marketlake.llm.words import sanitize_utf8
from marketlake.parameters import require_between


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits and the ridge (L2) ``penalty`` on the model weights.

    Training uses the full text of the ``max_examples`` labeled documents with the lowest ID hashes,
    and the ``max_features`` features that best separate the grades.
    """

    max_examples: int = 10_000
    max_features: int = 256
    penalty: float = 0.03

    def __post_init__(self) -> None:
        require_between("max_examples", self.max_examples, 1, 1_000_000)
        require_between(
            "max_features", self.max_features, 1, 100_000_000 // self.max_examples
        )
        require_between("penalty", self.penalty, 1e-6, 1e6)


def fit_quality_classifier(
    documents: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit a model on ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    Ratings with nulls or no matching document are ignored. Rows are deduplicated by ID, keeping the
    lowest grade and the lexicographically greatest text. If there is only one distinct grade, the
    model always predicts it.
    """
    labels = (
        ratings.groupBy("doc_id")
        .agg(F.min(col("grade").cast("int")).alias("grade"))
        .dropna()
    )
    labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max(sanitize_utf8("text")).alias("text"))
    )
    schema = (
        "doc_id bigint, grade int, features array<struct<column bigint, value double>>"
    )
    examples = write_staging_table(
        texts.mapInArrow(_featurize, schema), "examples"
    ).rows
    feature_ids = _select_top_features(examples, config.max_features)
    selected_features = F.filter(
        "features", lambda feature: feature.column.isin(feature_ids.tolist())
    )
    table = (
        examples.withColumn("features", selected_features).toArrow().sort_by("doc_id")
    )
    feature_lists = table["features"].combine_chunks()
    field_arrays = (field.to_numpy() for field in feature_lists.flatten().flatten())
    row_indices = boundaries_to_run_ids(
        lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    features = Features(len(table), row_indices, *field_arrays).restricted(feature_ids)
    return OrdinalModel.fit(
        features, feature_ids, table["grade"].to_numpy(), config.penalty
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    wanted_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the ``grading`` fields and a ``kept`` flag for each row.

    A row is kept if its text is not blank and its tail probability is at least ``min_probability``.
    A model trained on no ratings returns null scores and keeps all non-blank rows. Rows are graded
    independently, including duplicates and rows with a null ID. Empty input yields empty output.
    """
    graded = _with_grades(
        documents.select("doc_id", "text"), model, wanted_grade, min_probability
    )
    return graded.select("document.doc_id", "grading.*", "kept")


def filter_by_grade(
    documents: DataFrame,
    model: OrdinalModel,
    wanted_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` keeps, with all their columns. Does not shuffle."""
    graded = _with_grades(documents, model, wanted_grade, min_probability)
    return graded.filter("kept").select("document.*")


def grading(text: ColumnOrName, model: OrdinalModel, wanted_grade: int) -> Column:
    """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= wanted_grade)."""
    field_names = ["expected_grade", "tail_probability"]
    if not len(model.grades):
        return struct(*(lit(None).cast("double").alias(name) for name in field_names))

    @arrow_udf("expected_grade double, tail_probability double")
    def cumulative_link(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(model.grades)))
        for row_slice in compute_text_slices(texts):
            probs[row_slice] = model.probabilities(texts[row_slice])
        tail_probs = probs[:, model.grades >= wanted_grade].sum(axis=1)
        return pa.StructArray.from_arrays(
            [probs @ model.grades, tail_probs], field_names
        )

    return cumulative_link(sanitize_utf8(text))


def _with_grades(
    documents: DataFrame, model: OrdinalModel, wanted_grade: int, min_probability: float
) -> DataFrame:
    require_between("min_probability", min_probability, 0, 1)
    graded = documents.select(
        struct("*").alias("document"),
        grading("text", model, wanted_grade).alias("grading"),
    )
    meets_threshold = coalesce(
        col("grading.tail_probability") >= min_probability, lit(True)
    )
    return graded.withColumn(
        "kept", meets_threshold & coalesce("document.text", lit("")).rlike(r"\S")
    )


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the IDs of the features with the highest share of variance explained by grade."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return np.zeros(0, np.int64)
    group_size = map_from_arrays(
        lit(list(grade_counts)), lit(list(grade_counts.values()))
    )[col("grade")]
    stats_by_grade = (
        examples.select("grade", inline("features"))
        .groupBy("column", "grade")
        .agg(F.sum("value").alias("total"), expr("sum(value * value) AS squares"))
    )
    mean_correction = F.sum("total") ** 2 / sum(grade_counts.values())
    eta_squared = try_divide(
        F.sum(col("total") ** 2 / group_size) - mean_correction,
        F.sum("squares") - mean_correction,
    )
    scores = stats_by_grade.groupBy("column").agg(
        F.round(eta_squared, 9).alias("explained")
    )
    top_features = (
        scores.orderBy(desc("explained"), "column").limit(max_features).collect()
    )
    return np.array(sorted(row["column"] for row in top_features), np.int64)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = Features.of(batch["text"])
        order = features.rows.argsort(kind="stable")
        entries = pa.StructArray.from_arrays(
            [features.columns[order], features.values[order]], ["column", "value"]
        )
        offsets = lengths_to_offsets(np.bincount(features.rows, minlength=len(batch)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "grade": batch["grade"],
                "features": pa.ListArray.from_arrays(offsets, entries),
            }
        )

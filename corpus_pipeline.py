"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
the shared scratch directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from marketlake.llm import classifier, decontamination, jaccard, packing, personal_data
from marketlake.llm.byte_pairs import BytePairVocabulary
from marketlake.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, SEQUENCE_LENGTH
from marketlake.llm.tables import (
    CLEAN_GRADE,
    read_label_grades,
    read_table,
    read_texts,
    write_staging_table,
    get_tokenizer_path,
)
from marketlake.sources.scratch import release_materialized


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop wordless, junk and toxic documents."""
    model = classifier.fit_quality_classifier(docs, read_label_grades(spark, sf_dir))
    return classifier.filter_by_grade(docs, model, CLEAN_GRADE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 5-word shingle Jaccard similarity >= 0.8."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders. No documents are dropped."""
    return personal_data.mask_personal_data(docs, personal_data.default_model())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position in a packed sequence."""
    vocabulary = BytePairVocabulary.load(get_tokenizer_path(PACKING_VOCABULARY))
    chunks = packing.tokenize_and_split(
        docs, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return packing.pack_pieces(chunks, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_clean),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, which also needs ``labels`` and ``benchmark``.

    The result is empty if there are no input documents or all of them are filtered out.
    """
    docs = read_texts(spark, sf_dir)
    previous_checkpoint = None
    for name, transform in STAGES:
        checkpoint = write_staging_table(transform(spark, docs, sf_dir), name)
        if previous_checkpoint is not None:
            release_materialized(previous_checkpoint)
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs

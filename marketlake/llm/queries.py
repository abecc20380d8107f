"""Queries that run the corpus operators with production parameters on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from marketlake.llm import classifier, jaccard, language_model, packing, rules, sharding
from marketlake.llm.byte_pairs import BytePairVocabulary
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.personal_data import (
    BASE_DETECTORS,
    default_model,
    find_personal_data,
)
from marketlake.llm.tables import (
    CLEAN_GRADE,
    read_label_grades,
    read_table,
    read_texts,
    get_tokenizer_path,
)
from marketlake.llm.token_counts import UnigramVocabulary, count_tokens
from marketlake.llm.words import text_key
from marketlake.llm.wrappers import extract_main_text

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 0


def jaccard_join(
    spark: SparkSession, folder: str, *, shingle_words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Return each document's shingle count, link count and near-duplicate cluster."""
    return jaccard.jaccard_join(read_texts(spark, folder), shingle_words, similarity)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's matched benchmark items, full-match count and highest similarity."""
    documents = read_texts(spark, folder)
    items = read_table(spark, folder, "benchmark")
    return find_contamination(documents, items).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "bigint(size(filter(matches, found -> found.whole))) AS n_whole_items",
        "array_join(transform(matches.item_id, id -> string(id)), ',') AS item_ids",
        "array_max(matches.similarity) AS similarity",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and filter result, using per-language cutoffs."""
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    return rules.apply_rules(read_texts(spark, folder), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_counts(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens using the 32,000-piece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.load(
        get_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    return count_tokens(read_texts(spark, folder), vocabulary)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(read_texts(spark, folder), held_out)


def sequence_packing(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    vocabulary = BytePairVocabulary.load(
        get_tokenizer_path(PACKING_VOCABULARY, tokenizers)
    )
    documents = read_texts(spark, folder)
    pieces = packing.tokenize_and_split(
        documents, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(piece_metadata, SEQUENCE_LENGTH)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it is kept."""
    documents = read_texts(spark, folder)
    model = classifier.fit_quality_classifier(
        documents, read_label_grades(spark, folder)
    )
    return classifier.grade_documents(documents, model, CLEAN_GRADE)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    detections = find_personal_data(read_texts(spark, folder), default_model())
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_DETECTORS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def ring_sharding(spark: SparkSession, folder: str, *, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count, and identical texts
    are co-located where capacity allows."""
    text = coalesce("text", lit(""))
    manifest = read_texts(spark, folder).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        text_key("text").alias("text_key"),
    )
    return sharding.assign_shards(manifest, n_shards, key="text_key").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing the site template and page-level boilerplate."""
    articles = extract_main_text(read_texts(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))

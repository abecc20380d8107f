"""Document lineage: change detection between fetches and manifest reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, left, length, max_by

from marketlake.functions.hashes import multiset_hash
from marketlake.operators.groups import with_sequence
from marketlake.operators.union import tagged_union
from marketlake.plans.answers import with_content_digest


def compute_document_fingerprints(df: DataFrame, dataset: str) -> DataFrame:
    """Return each document's row count, content hash and whether it is ``unchanged`` from the
    ticker's previous document. The hash is independent of row order."""
    documents = (
        with_content_digest(df)
        .select("ticker", "document_id", "row_id", "digest")
        .distinct()
        .groupBy("ticker", "document_id")
        .agg(
            count("*").alias("row_count"),
            multiset_hash("digest").alias("document_hash"),
        )
    )
    # Sort within daily buckets to limit skew from frequently fetched tickers.
    day_bucket = left("document_id", length("ticker") + len(f"_{dataset}_yyyyMMdd"))
    sequenced_df = with_sequence(
        documents, ["ticker"], "document_id", day_bucket, "document_hash"
    )
    return sequenced_df.selectExpr(
        *documents.columns, "document_hash <=> previous AS unchanged"
    )


def reconcile_manifest(
    manifest: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return both row counts and a ``verdict`` for each document that is stored or logged as ok."""
    document_key = ["dataset", "document_id"]
    ids_by_dataset = {
        name: df.select("document_id", "row_id") for name, df in datasets.items()
    }
    stored_counts = (
        tagged_union(ids_by_dataset, "dataset")
        .groupBy(*document_key)
        .agg(count_distinct("row_id").alias("stored_rows"))
    )
    logged_counts = (
        manifest.filter((col("status") == "ok") & col("dataset").isin(*datasets))
        .groupBy(*document_key)
        .agg(max_by("row_count", "row_id").alias("logged_rows"))
    )
    verdict = expr("""CASE WHEN logged_rows IS NULL THEN 'not_logged'
                             WHEN stored_rows IS NULL THEN 'not_stored'
                             WHEN logged_rows = stored_rows THEN 'match'
                             ELSE 'count_differs' END""")
    return logged_counts.join(stored_counts, document_key, "full").withColumn(
        "verdict", verdict
    )

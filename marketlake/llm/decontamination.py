"""Find and remove documents that contain exact or fuzzy copies of all or part of a benchmark item.

Benchmark items are indexed in shards of bounded size, and each shard is matched in one pass over
the corpus. If the benchmark fits in a single shard, the corpus is not shuffled.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from marketlake.llm.batches import compute_text_slices
from marketlake.llm.simhash import ItemIndex, MatchConfig
from marketlake.llm.tables import write_staging_table
from marketlake.llm.words import sanitize_utf8, text_key

PART_BYTES = 1 << 22

# Per-item overhead of the Hamming index, in equivalent bytes of text.
_MIN_ITEM_BYTES = 200

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "distance": pa.int32(),
            "similarity": pa.float64(),
            "whole": pa.bool_(),
            "item_word": pa.int64(),
        }
    )
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` sorted by ``item_id`` per row.

    ``benchmark`` must have ``item_id`` and ``text``. Each match describes the best window for one
    item: its ``first_word`` and ``n_words``, its Hamming ``distance``, and its exact ``similarity``
    to the ``whole`` item or, failing that, to the excerpt starting at ``item_word``. Ties go to the
    earliest window.

    Texts and items that are null or shorter than a shingle never match, and an empty benchmark
    yields no matches. Benchmark items are deduplicated. Every document row produces an output row,
    including duplicates and rows with a null ID. ``part_bytes`` sets the target shard size and does
    not affect the results.
    """
    matched = _with_matches(
        documents.select("doc_id", "text"), benchmark, config, part_bytes
    )
    return matched.selectExpr(
        "document.doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    matched = _with_matches(documents, benchmark, config, part_bytes)
    return matched.where("size(matches) = 0").select("document.*")


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, part_bytes: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    total_bytes = zeroifnull(
        F.sum(greatest(octet_length("text"), lit(_MIN_ITEM_BYTES)))
    )
    items = write_staging_table(items.distinct(), "items", load=total_bytes)
    n_shards = max(math.ceil(items.totals["load"] / part_bytes), 1)

    def match_shard(shard: int) -> Column:
        shard_items = items.rows.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        return _find_matches("document.text", shard_items.toArrow(), config)

    df = documents.select(struct("*").alias("document"))
    match_columns = [match_shard(0)]
    if n_shards > 1:
        df = df.withColumn("text_key", text_key("document.text"))
        staging_paths = [
            write_staging_table(
                df.select("text_key", explode(match_shard(shard))), "matches"
            ).location
            for shard in range(1, n_shards)
        ]
        other_matches = documents.sparkSession.read.parquet(*staging_paths).groupBy(
            "text_key"
        )
        other_matches = write_staging_table(
            other_matches.agg(collect_set("col").alias("others")), "matches"
        ).rows
        df = df.join(other_matches, "text_key", "left")
        match_columns.append(coalesce("others", array()))
    return df.select("document", sort_array(concat(*match_columns)).alias("matches"))


def _find_matches(text_column: str, items: pa.Table, config: MatchConfig) -> Column:
    item_ids = items["item_id"].to_pylist()
    item_texts = items["text"].to_pylist()

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(pa.array(item_texts, pa.string()), config)
        for texts in batches:
            matches = [[] for _ in range(len(texts))]
            for row_slice in compute_text_slices(texts):
                for row_idx, item_idx, *window in index.matches(texts[row_slice]):
                    matches[row_slice.start + row_idx].append(
                        (item_ids[item_idx], *window)
                    )
            yield pa.array(matches, _MATCHES_TYPE)

    return match_windows(sanitize_utf8(text_column))

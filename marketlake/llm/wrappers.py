"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with its host's most common layout. Text that appears in the same region on
most pages is template text. The region with the most variable text is the content slot. Every page
votes, but votes are partially aggregated before the shuffle, so a host's pages never have to be
collected in a single task.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.batches import slice_batches
from marketlake.llm.dom import parse_page
from marketlake.llm.layouts import UNMATCHED, Layout
from marketlake.llm.tables import write_staging_table
from marketlake.llm.words import sanitize_utf8
from marketlake.parameters import require_between

# Articles can legitimately share passages, so text inside an article is treated as template only
# if it appears on at least this many pages.
_MIN_PAGES_TO_OVERRIDE_ARTICLE = 4
_PAGES_AT_ONCE, _REMEMBERED_LAYOUTS = 256, 256
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"

# The list columns have one entry per block: its layout node, text hash (marks), weight (0 unless
# it is prose) and text (null for boilerplate).
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "layout": pa.string(),
        "nodes": pa.list_(pa.int32()),
        "marks": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
    }
)
_VOTES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "slot": pa.int32(),
        "mark": pa.int64(),
        "weight": pa.int32(),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(
    pages_df: DataFrame, template_threshold: float = 0.6
) -> DataFrame:
    """Extract each page's main ``text`` from ``html``, returning it with ``page_id`` and ``url``.

    The text comes from the content slot. It excludes template text and anything the markup flags
    as boilerplate, such as ads and comments, which also vary between pages. Character references
    are decoded, whitespace is collapsed, and blocks are joined with a single space.

    A page falls back to its own highest-weight region if it has no host, is the only page on its
    host, or lacks the host's content slot. Null or empty HTML produces an empty string. Duplicate
    pages each produce an output row but vote only once. Empty input produces empty output.
    """
    parsed_df = parse_pages(pages_df)
    return apply_wrappers(parsed_df, induce_wrappers(parsed_df, template_threshold))


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page once into a staging table used to both induce and apply wrappers."""
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    html_df = pages_df.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        host.alias("host"),
        sanitize_utf8("html").alias("html"),
    )
    return write_staging_table(
        html_df.mapInArrow(_parse_batches, from_arrow_schema(_PARSED_SCHEMA)), "pages"
    ).rows


def induce_wrappers(parsed_df: DataFrame, template_threshold: float = 0.6) -> DataFrame:
    """Induce a wrapper for each host with multiple distinct pages: the ``exemplar`` layout, its
    content ``slot``, and the ``template`` texts found on at least ``template_threshold`` of pages.

    Template size is bounded by the host's average page size divided by the threshold, regardless
    of page count. Ties go to the lexicographically last layout and to the lowest slot index.
    """
    require_between("template_share", template_threshold, 0.1, 1)
    prose_hashes = F.filter("marks", lambda _, i: col("weights")[i] > 0)
    unique_pages_df = (
        parsed_df.where("host IS NOT NULL AND size(marks) > 0")
        .groupBy("host", xxhash64(prose_hashes))
        .agg(F.min(struct("layout", "nodes", "marks", "weights")).alias("page"))
    )
    unique_pages_df = write_staging_table(
        unique_pages_df.select("host", "page.*"), "voters"
    ).rows
    hosts_df = (
        unique_pages_df.groupBy("host", "layout")
        .count()
        .groupBy("host")
        .agg(
            expr("max(struct(count, layout)).layout AS exemplar"),
            expr("sum(count) AS pages"),
        )
    )
    hosts_df = write_staging_table(hosts_df.where("pages > 1"), "hosts").rows
    min_votes = greatest(col("pages") * template_threshold, lit(2))
    text_votes_df = (
        unique_pages_df.join(hosts_df, "host")
        .mapInArrow(_compute_slot_votes, from_arrow_schema(_VOTES_SCHEMA))
        .groupBy("host", "slot", "mark")
        .agg(count("*").alias("votes"), F.max("weight").alias("weight"))
        .join(hosts_df.select("host", "pages"), "host")
        .withColumn("constant", col("votes") >= min_votes)
    )
    slots_df = text_votes_df.groupBy("host", "slot").agg(
        expr("sum(weight) FILTER (WHERE NOT constant AND weight > 0) AS varying"),
        expr(
            "collect_list(struct(slot, mark, votes)) FILTER (WHERE constant) AS template"
        ),
    )
    wrappers_df = slots_df.groupBy("host").agg(
        expr("max_by(slot, struct(varying, -slot)) FILTER (WHERE varying > 0) AS slot"),
        flatten(collect_list("template")).alias("template"),
    )
    return write_staging_table(wrappers_df.join(hosts_df, "host"), "wrappers").rows


def apply_wrappers(parsed_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Extract the main text of parsed pages. The wrappers may be induced from other pages."""
    return parsed_df.join(wrappers_df, "host", "left").mapInArrow(
        _extract_text_batches, from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_layout, _ = _make_cached_aligner()

    def parse_fields(html: str) -> tuple:
        layout, blocks = parse_page(html)
        node_weights = get_layout(layout).promise
        return (
            layout,
            [block.node for block in blocks],
            [xxhash.xxh3_64_intdigest(block.text.encode()) >> 1 for block in blocks],
            [
                0 if b.furniture or b.linked else len(b.text) * node_weights[b.node]
                for b in blocks
            ],
            [None if block.furniture else block.text for block in blocks],
        )

    for batch in slice_batches(batches, "html"):
        columns = zip(*map(parse_fields, batch["html"].to_pylist()))
        yield pa.record_batch(
            [*batch.columns[:3], *map(list, columns)], schema=_PARSED_SCHEMA
        )


def _compute_slot_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _, get_slots = _make_cached_aligner()
    for batch in _split_batches(batches):
        votes = []
        for page in batch.to_pylist():
            slots = get_slots(page["layout"], page["exemplar"])
            blocks = zip(page["nodes"], page["marks"], page["weights"])
            text_weights = {
                (slots[node], text_hash): weight for node, text_hash, weight in blocks
            }
            votes += [
                (page["host"], slot, text_hash, weight)
                for (slot, text_hash), weight in text_weights.items()
                if slot != UNMATCHED
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(votes, pa.struct(_VOTES_SCHEMA))
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_layout, get_slots = _make_cached_aligner()

    def extract_text(page: dict) -> str:
        layout = get_layout(page["layout"])
        slots = get_slots(page["layout"], page["exemplar"])
        blocks = _get_content_blocks(page, layout, slots)
        if page["slot"] in slots:
            region = slots.index(page["slot"])
            # Matching tags can align across unrelated layouts, so require the labels to match too.
            labels_match = (
                layout.labels[region]
                == get_layout(page["exemplar"]).labels[page["slot"]]
            )
            if labels_match and (text := _join_region_text(blocks, layout, region)):
                return text
        region_weights = Counter({0: 0})
        for node, weight, _ in blocks:
            region_weights[layout.regions[node]] += weight
        return _join_region_text(
            blocks, layout, max(region_weights, key=region_weights.get)
        )

    for batch in _split_batches(batches):
        texts = list(map(extract_text, batch.drop_columns(["url", "host"]).to_pylist()))
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts], schema=_EXTRACTED_SCHEMA
        )


def _get_content_blocks(
    page: dict, layout: Layout, slots: list[int]
) -> list[tuple[int, int, str]]:
    """Return (node, weight, text) for blocks that are not template, boilerplate or link lists."""
    template_votes = {
        (entry["slot"], entry["mark"]): entry["votes"]
        for entry in page["template"] or []
    }
    blocks = zip(page["nodes"], page["marks"], page["weights"], page["texts"])
    content_blocks = []
    for node, text_hash, weight, text in blocks:
        in_article = layout.tags[layout.regions[node]] == "article"
        min_votes = _MIN_PAGES_TO_OVERRIDE_ARTICLE if in_article else 1
        is_template = template_votes.get((slots[node], text_hash), 0) >= min_votes
        is_menu = (
            not weight
            and not in_article
            and layout.tags[node] in ("li", "div", "td", "body")
        )
        if text and not is_template and not is_menu:
            content_blocks.append((node, weight, text))
    return content_blocks


def _join_region_text(
    blocks: list[tuple[int, int, str]], layout: Layout, region: int
) -> str:
    content_nodes = layout.content(region)
    return " ".join(text for node, _, text in blocks if node in content_nodes)


def _make_cached_aligner() -> (
    tuple[Callable[[str], Layout], Callable[[str, str | None], list[int]]]
):
    """Return functions that parse and align layouts, LRU-cached because most layouts repeat."""
    get_layout = lru_cache(_REMEMBERED_LAYOUTS)(Layout)

    @lru_cache(_REMEMBERED_LAYOUTS)
    def get_slots(layout: str, exemplar: str | None) -> list[int]:
        page_layout = get_layout(layout)
        return (
            page_layout.slots(get_layout(exemplar))
            if exemplar
            else [UNMATCHED] * len(page_layout.labels)
        )

    return get_layout, get_slots


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_AT_ONCE):
            yield batch[start : start + _PAGES_AT_ONCE]

"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count all shingles in a fixed-size sketch, and sort each set by frequency, rarest shingle first.
2. Deduplicate identical sets, keeping the number of copies of each.
3. Build an inverted index of the set prefixes. Probe its posting lists with block skipping to keep
   only the entries that may have a match.
4. Group the candidates of each posting list by its lowest set id, the leader. Near-duplicates share
   most lists and so have few leaders: a text is shuffled once per leader, not per list or pair.
5. Within each leader's group, derive overlaps from those of a pivot set. A link (a matching pair)
   is counted only in the group of its first shared token, and the task emits it only as part of a
   degree and a spanning tree.

Long posting lists and large groups are split into logical partitions of bounded size. Each
partition is first processed on its own. This settles the entries that find a candidate there, and
finds clusters: sets so close to a pivot that they all match each other. Only open (unsettled) rows
are compared across partitions, so the cost of a group of mutually matching near-duplicates is
linear in its size. The list of pairs is never materialized.

Joins between tables that grow with the corpus are hinted as sort-merge joins. Otherwise Spark
estimates their size from compressed files, counts an exploded array as one row, and would collect
an index of millions of entries on the driver to broadcast it. Only the sketch and a Bloom filter,
both of bounded size, are broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from marketlake.llm.batches import (
    lengths_to_offsets,
    find_run_boundaries,
    boundaries_to_run_ids,
    slice_batches,
    rebatch_by_group,
)
from marketlake.llm.meetings import (
    group_partition_pairs,
    with_partition_counts,
    group_within_partitions,
)
from marketlake.llm.skipping import (
    PivotOverlapIndex,
    Threshold,
    candidate_pair_mask,
    signature,
)
from marketlake.llm.tables import write_staging_table
from marketlake.llm.words import Words, sanitize_utf8, text_key
from marketlake.operators.graph import connected_components
from marketlake.operators.groups import join_aggregate, with_group_aggregates
from marketlake.parameters import require_between
from marketlake.sources.parquet import WriteResult
from marketlake.sources.scratch import release_materialized

_SKETCH_BITS, _RANK_BITS, _STRIPES = 20, 16, 1024

# Maximum number of 64-bit blocks in the broadcast Bloom filter, regardless of the candidate count.
MAX_BROADCAST_KEYS = 1 << 18

_PROFILES = """doc_id bigint, text_key binary, n_shingles bigint, digest binary, signature binary,
    prefix array<bigint>"""
_PROBED = "token bigint, leader bigint, set_id bigint, position int, split boolean, settled boolean"


@dataclass(frozen=True)
class PartitionSizes:
    """Target average partition sizes: ``entries`` for a posting list, ``sets`` and ``shingles`` for
    a candidate group. A task compares two partitions at a time. These do not affect results.
    """

    entries: int = 2048
    sets: int = 512
    shingles: int = 1 << 18

    def for_entries(self, condition: Column) -> Column:
        """Return an aggregate for the partition count of the entries matching ``condition``."""
        return ceil(count_if(condition) / self.entries)

    def for_sets(self, condition: Column) -> Column:
        """Return an aggregate for the partition count of the sets matching ``condition``."""
        n_sets = count_if(condition)
        n_shingles = F.sum(when(condition, col("n_shingles")))
        return least(
            ceil(greatest(n_sets / self.sets, n_shingles / self.shingles)), n_sets
        )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    parts: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    A document's set holds its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two rows are linked if the Jaccard similarity
    of their sets is greater than or equal to ``similarity``. ``n_links`` is the number of other
    rows linked to a row, and ``component_id`` is the smallest id in its connected component.
    Shingles are compared by their 64-bit hashes.

    Null texts and texts without words have no links. Each row is treated as a separate document, so
    duplicate rows link to each other. ``component_id`` is null only if every id in the component is
    null. Empty input returns an empty DataFrame.
    """
    components_df = _assign_components(
        documents, shingle_words, similarity, parts, count_links=True
    )
    return components_df.selectExpr(
        "doc_id", "n_shingles", "root.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    parts: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of ``jaccard_join``.

    All input columns are returned. Rows without words are kept, but rows with the same id and text
    are still deduplicated.
    """
    components_df = _assign_components(
        documents, shingle_words, similarity, parts, count_links=False
    )
    roots_df = components_df.filter("root = node").select("node").hint("merge")
    keyed_df = documents.select(
        _node_id(col("doc_id"), text_key("text")).alias("node"),
        struct("*").alias("document"),
    )
    return (
        keyed_df.dropDuplicates(["node"])
        .join(roots_df, "node", "left_semi")
        .select("document.*")
    )


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to sorted token sets. A token is a shingle hash whose high bits are replaced
    by the frequency rank of its sketch cell."""

    width: int
    cell_ranks: Broadcast

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = Words.of(texts).shingles(self.width)
        ranks = self.cell_ranks.value[_hashes_to_cells(hashes)].astype(np.int64)
        hash_bits = 64 - _RANK_BITS
        tokens = (ranks << hash_bits) | (hashes.view(np.int64) & ((1 << hash_bits) - 1))
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        is_first = np.ones(len(tokens) + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[offsets] = True
        first_indices = np.flatnonzero(is_first)
        return np.split(
            tokens[first_indices[:-1]], first_indices.searchsorted(offsets[1:-1])
        )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    similarity: float,
    parts: PartitionSizes,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``node`` id and component ``root``, plus ``n_links`` if ``count_links``."""
    require_between("shingle_words", shingle_words, 1, 64)
    require_between("similarity", similarity, 0.01, 1)
    threshold = Threshold.of(similarity)
    texts = documents.select(
        col("doc_id").cast("bigint"),
        text_key("text").alias("text_key"),
        sanitize_utf8("text").alias("text"),
    )
    shingler = _Shingler(shingle_words, _rank_sketch_cells(texts, shingle_words))
    profiles_df = texts.mapInArrow(
        partial(_build_set_profiles, shingler, threshold), _PROFILES
    )
    staged_profiles = write_staging_table(
        profiles_df.withColumn("set_id", monotonically_increasing_id()), "profiles"
    )
    profiles_df = staged_profiles.rows.withColumn(
        "node", _node_id(col("doc_id"), col("text_key"))
    )
    staged_sets = _deduplicate_sets(profiles_df)
    staged_members = _build_candidate_groups(staged_sets.rows, threshold, parts)
    links_df = _SetVerifier(texts, shingler, threshold, parts, count_links).links(
        staged_members
    )

    roots_df = connected_components(links_df.selectExpr("node AS a", "root AS b"))
    degrees_df = links_df.groupBy("node").agg(F.sum("degree").alias("degree"))
    set_components_df = (
        staged_sets.rows.join(roots_df.hint("merge"), "node", "left")
        .join(degrees_df.hint("merge"), "node", "left")
        .selectExpr(
            "digest",
            "nvl(root, node) AS root",
            "copies - 1 + nvl(degree, 0) AS n_links",
        )
    )
    result_df = profiles_df.join(
        set_components_df.hint("merge"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "node",
        "nvl(root, node) AS root",
        "nvl(n_links, 0) AS n_links",
    )
    result_df = write_staging_table(
        result_df if count_links else result_df.drop("n_links"), "classes"
    ).rows
    release_materialized(staged_profiles)
    release_materialized(staged_sets)
    return result_df


def _node_id(doc_id: Column, key: Column) -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last."""
    return struct(
        doc_id.isNull().alias("nameless"),
        doc_id.cast("bigint").alias("doc_id"),
        key.alias("text_key"),
    )


def _rank_sketch_cells(texts: DataFrame, width: int) -> Broadcast:
    """Rank the sketch cells by shingle count and broadcast the ranks (2 MB at any corpus size)."""
    schema = "stripe bigint, counts binary"
    partial_counts_df = texts.select("text").mapInArrow(
        partial(_count_sketch_cells, width), schema
    )
    counts = np.zeros((_STRIPES, (1 << _SKETCH_BITS) // _STRIPES), np.int64)
    for stripe, cells in (
        partial_counts_df.repartition("stripe")
        .mapInArrow(_sum_stripe_counts, schema)
        .collect()
    ):
        counts[stripe] = np.frombuffer(cells, np.int64)
    ranks = np.empty(counts.size, np.int16)
    rank_buckets = np.arange(counts.size) >> (_SKETCH_BITS - _RANK_BITS)
    ranks[counts.argsort(axis=None, kind="stable")] = rank_buckets - (
        1 << (_RANK_BITS - 1)
    )
    return texts.sparkSession.sparkContext.broadcast(ranks)


def _deduplicate_sets(profiles_df: DataFrame) -> WriteResult:
    representative = F.min(
        struct("node", "set_id", "n_shingles", "signature", "prefix")
    )
    sets = profiles_df.filter("n_shingles > 0").groupBy("digest")
    sets = sets.agg(representative.alias("first"), count("*").alias("copies"))
    return write_staging_table(sets.select("digest", "copies", "first.*"), "sets")


def _build_candidate_groups(
    sets: DataFrame, threshold: Threshold, parts: PartitionSizes
) -> WriteResult:
    """Group candidate sets by ``leader``, with the ``positions`` of the tokens that selected it."""
    candidates_df = _find_candidate_entries(sets, threshold, parts)
    assignments_df = candidates_df.groupBy("leader", "set_id").agg(
        collect_set("position").alias("positions")
    )
    members_df = _merge_leaders(write_staging_table(assignments_df, "led").rows).hint(
        "merge"
    )
    return write_staging_table(
        members_df.join(sets.drop("digest", "signature", "prefix"), "set_id"), "members"
    )


def _find_candidate_entries(
    sets: DataFrame, threshold: Threshold, parts: PartitionSizes
) -> DataFrame:
    """Probe within each posting list partition, then probe open entries across partitions."""
    entries_df = sets.select("set_id", posexplode("prefix").alias("position", "token"))
    signatures_df = sets.select("set_id", "n_shingles", "signature").hint("merge")
    token_stats_df = entries_df.groupBy("token").agg(
        count("*").alias("n"), F.min("set_id").alias("leader")
    )
    shared_df = entries_df.join(
        write_staging_table(token_stats_df.filter("n > 1"), "lists").rows.hint("merge"),
        "token",
    )
    shared_df = shared_df.join(signatures_df, "set_id").withColumn(
        "split", col("n") > parts.entries
    )
    probe = partial(_probe_index, threshold)
    sort_cols = ("n_shingles", "position")
    partitioned_df = group_within_partitions(
        shared_df, "token", ceil(col("n") / parts.entries), *sort_cols
    )
    staged_probes = write_staging_table(
        partitioned_df.mapInArrow(probe, _PROBED),
        "probed",
        open=count_if(~col("settled")),
    )
    probed_df = staged_probes.rows
    if staged_probes.totals["open"]:
        split_df = with_partition_counts(
            probed_df.filter("split"), "token", parts.for_entries
        )
        paired_df = group_partition_pairs(
            split_df.join(signatures_df, "set_id"), "token", *sort_cols
        )
        probed_df = probed_df.union(paired_df.mapInArrow(probe, _PROBED))
    return probed_df.filter("settled")


def _merge_leaders(assignments_df: DataFrame) -> DataFrame:
    """Merge each leader's group into the lowest group that the leader belongs to. Otherwise
    near-duplicates would form another group for each posting list that lacks their lowest set.
    """
    min_leaders_df = (
        assignments_df.groupBy("set_id").agg(F.min("leader")).toDF("leader", "head")
    )
    return (
        join_aggregate(assignments_df, min_leaders_df.hint("merge"), ["leader"])
        .groupBy(coalesce("head", "leader").alias("leader"), "set_id")
        .agg(flatten(collect_list("positions")).alias("positions"))
    )


@dataclass(frozen=True)
class _SetVerifier:
    """Verifies candidates by re-reading their texts and comparing the full shingle sets."""

    texts: DataFrame
    shingler: _Shingler
    threshold: Threshold
    parts: PartitionSizes
    count_links: bool

    def links(self, staged_members: WriteResult) -> DataFrame:
        """Return linked sets with their ``root`` and ``degree`` per comparison group or cluster."""
        partition_counts_df = staged_members.rows.groupBy("leader").agg(
            self.parts.for_sets(lit(True)).alias("n")
        )
        large_groups = write_staging_table(
            partition_counts_df.filter("n > 1"), "crowded"
        )
        if not large_groups.written:
            singleton_cols = {"circle": col("set_id"), "settled": lit(False)}
            return self._verified(staged_members.rows.withColumns(singleton_cols))
        members_df = join_aggregate(
            staged_members.rows, large_groups.rows.hint("merge"), ["leader"]
        )
        clusters_df = self._circles(members_df.filter("n IS NOT NULL"))
        verified_df = self._verified(
            _mark_largest_clusters_settled(staged_members.rows, clusters_df)
        )
        return verified_df.unionByName(clusters_df.select(*verified_df.columns))

    def _circles(self, members_df: DataFrame) -> DataFrame:
        """Assign each set to its largest cluster, if any. ``circle`` is the cluster's lowest set id.

        The partitions of a group of near-duplicates independently compute the same pivot.
        """
        partitioned_df = group_within_partitions(
            self._with_texts(members_df), "leader", col("n")
        )
        find_clusters = partial(
            _find_pivot_clusters, self.shingler, self.threshold, self.count_links
        )
        schema = members_df.selectExpr(
            "set_id", "node", "copies", "binary(NULL) AS pivot"
        ).schema
        pivots_df = write_staging_table(
            partitioned_df.mapInArrow(find_clusters, schema), "pivots"
        ).rows
        best_pivots_df = (
            with_group_aggregates(pivots_df.hint("merge"), ["pivot"], size=count("*"))
            .groupBy("set_id", "node", "copies")
            .agg(F.max(struct("size", "pivot")).pivot.alias("pivot"))
        )
        aggregates = {
            "circle": F.min("set_id"),
            "root": F.min("node"),
            "size": F.sum("copies"),
        }
        best_pivots_df = write_staging_table(best_pivots_df, "chosen").rows
        clusters_df = with_group_aggregates(
            best_pivots_df.hint("merge"), ["pivot"], **aggregates
        )
        result_df = clusters_df.selectExpr(
            "set_id", "circle", "node", "root", "size - copies AS degree"
        )
        return write_staging_table(result_df, "circles").rows

    def _verified(self, members_df: DataFrame) -> DataFrame:
        counted_df = with_partition_counts(members_df, "leader", self.parts.for_sets)
        paired_df = group_partition_pairs(
            self._with_texts(counted_df), "leader", "node"
        )
        schema = members_df.selectExpr(
            "node", "node AS root", "copies AS degree"
        ).schema
        verify = partial(_verify_candidates, self.shingler, self.threshold)
        return write_staging_table(paired_df.mapInArrow(verify, schema), "links").rows

    def _with_texts(self, members_df: DataFrame) -> DataFrame:
        keyed_df = members_df.withColumn("text_key", col("node.text_key"))
        texts_df = _bloom_filter_texts(self.texts, keyed_df)
        texts_df = texts_df.groupBy("text_key").agg(first("text").alias("text"))
        return keyed_df.join(texts_df.hint("merge"), "text_key")


def _bloom_filter_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the texts whose ``text_key`` is in ``wanted``, plus a few Bloom filter false positives.
    This avoids shuffling the remaining texts."""
    block_key = pmod(xxhash64("text_key"), lit(MAX_BROADCAST_KEYS))
    bit_exprs = (
        f"shiftleft(1L, int((xxhash64(text_key) >> {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_df = wanted.groupBy(block_key.alias("key")).agg(bit_or(mask).alias("bits"))
    might_contain = (block_key == col("key")) & (mask.bitwiseAND(col("bits")) == mask)
    return texts.join(broadcast(bloom_df), might_contain, "left_semi")


def _mark_largest_clusters_settled(
    members_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Mark each leader's largest cluster as settled. Unclustered sets become singleton clusters."""
    members_df = members_df.join(
        clusters_df.select("set_id", "circle").hint("merge"), "set_id", "left"
    )
    sizes_df = (
        members_df.filter("circle IS NOT NULL").groupBy("leader", "circle").count()
    )
    largest_df = sizes_df.groupBy("leader").agg(
        expr("max(struct(count, circle)).circle AS largest")
    )
    cluster_cols = {
        "settled": expr("(circle = largest) IS TRUE"),
        "circle": nvl("circle", "set_id"),
    }
    marked_df = join_aggregate(
        members_df, largest_df.hint("merge"), ["leader"]
    ).withColumns(cluster_cols)
    return write_staging_table(marked_df.drop("largest"), "settled").rows


def _hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SKETCH_BITS)).view(np.int64)


def _count_sketch_cells(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _SKETCH_BITS, np.int64)
    for batch in slice_batches(batches):
        np.add.at(
            counts, _hashes_to_cells(Words.of(batch["text"]).shingles(width)[0]), 1
        )
    stripes = enumerate(counts.reshape(_STRIPES, -1))
    yield from _stripes_to_batches(
        {stripe: cells for stripe, cells in stripes if cells.any()}
    )


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for stripe, cells in zip(batch["stripe"].to_pylist(), batch["counts"]):
            sums[stripe] += np.frombuffer(cells.as_buffer(), np.int64)
    yield from _stripes_to_batches(sums)


def _stripes_to_batches(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if stripes:
        counts = [cells.tobytes() for cells in stripes.values()]
        yield pa.record_batch({"stripe": list(stripes), "counts": counts})


def _build_set_profiles(
    shingler: _Shingler, threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingler.sets(batch["text"])
        prefixes = [tokens[: threshold.prefix_length(len(tokens))] for tokens in sets]
        offsets = lengths_to_offsets(list(map(len, prefixes)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": list(map(len, sets)),
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "signature": list(map(signature, sets)),
                "prefix": pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
            }
        )


def _probe_index(
    threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, boundaries in rebatch_by_group(batches, ["token", "meeting"]):
        set_ids, sizes, positions = (
            batch[name].to_numpy() for name in ("set_id", "n_shingles", "position")
        )
        signatures = b"".join(batch["signature"].to_numpy(zero_copy_only=False))
        signatures = np.frombuffer(signatures, np.uint8).reshape(len(batch), -1)
        list_ids = boundaries_to_run_ids(boundaries)
        is_candidate = candidate_pair_mask(
            list_ids, sizes, positions, signatures, threshold
        )
        # Sets cannot match across a large size gap, so each side of a gap gets its own leader.
        size_gaps = threshold.smallest_partner(sizes[is_candidate]) > np.roll(
            sizes[is_candidate], 1
        )
        run_boundaries = find_run_boundaries(
            list_ids[is_candidate], np.cumsum(size_gaps)
        )
        leaders = set_ids.copy()
        leaders[is_candidate] = np.minimum.reduceat(
            set_ids[is_candidate], run_boundaries[:-1]
        )[boundaries_to_run_ids(run_boundaries)]
        # Partitions of a split list cannot see each other's candidates, so use the list-wide leader.
        is_split = batch["split"].to_numpy(zero_copy_only=False)
        columns = {
            "token": batch["token"],
            "leader": np.where(is_split, batch["leader"].to_numpy(), leaders),
            "set_id": set_ids,
            "position": positions,
            "split": is_split,
            "settled": is_candidate,
        }
        yield pa.record_batch(columns).filter(is_candidate | is_split)


def _find_pivot_clusters(
    shingler: _Shingler,
    threshold: Threshold,
    count_links: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each partition's core sets with a digest of its pivot. If links are not counted, a
    cluster only needs to be connected, so it also includes the sets linked to the core.
    """
    for batch, boundaries in rebatch_by_group(
        slice_batches(batches), ["leader", "meeting"]
    ):
        sets = shingler.sets(batch["text"])
        for start, end in pairwise(boundaries.tolist()):
            index = PivotOverlapIndex(sets[start:end], threshold)
            in_cluster = in_core = index.core()
            if not count_links:
                in_cluster = [
                    in_core[i] or index.linked_with(i)[in_core].any()
                    for i in range(len(in_core))
                ]
            cluster = (
                batch[start:end].select(["set_id", "node", "copies"]).filter(in_cluster)
            )
            digest = xxhash.xxh3_128_digest(index.pivot)
            yield cluster.append_column("pivot", pa.repeat(digest, len(cluster)))


def _verify_candidates(
    shingler: _Shingler, threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, boundaries in rebatch_by_group(
        slice_batches(batches), ["leader", "meeting"]
    ):
        sets = shingler.sets(batch["text"])
        own_partition, other_partition, copies, cluster_ids = (
            batch[name].to_numpy() for name in ("part", "other", "copies", "circle")
        )
        token_positions = batch["positions"].to_numpy(zero_copy_only=False)
        roots = np.arange(len(batch))
        degrees = np.zeros(len(batch), np.int64)
        for start, end in pairwise(boundaries.tolist()):
            group_roots = roots[start:end]
            sides = (
                own_partition[start:end]
                if own_partition[start] != other_partition[start]
                else None
            )
            links = PivotOverlapIndex(sets[start:end], threshold).links(sides)
            for member, matches, first_shared in links:
                matches = matches[
                    np.isin(first_shared, token_positions[start + member])
                ]
                matches = matches[
                    cluster_ids[start + matches] != cluster_ids[start + member]
                ]
                degrees[start + member] += copies[start + matches].sum()
                degrees[start + matches] += copies[start + member]
                roots_to_merge = np.append(group_roots[matches], group_roots[member])
                if roots_to_merge.min() != roots_to_merge.max():
                    group_roots[np.isin(group_roots, roots_to_merge)] = (
                        roots_to_merge.min()
                    )
        linked_indices = np.flatnonzero(degrees)
        nodes = batch["node"].take(linked_indices)
        root_nodes = batch["node"].take(roots[linked_indices])
        yield pa.record_batch(
            {"node": nodes, "root": root_nodes, "degree": degrees[linked_indices]}
        )

import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import queries
from marketlake.llm.decontamination import drop_contaminated, find_contamination
from marketlake.llm.simhash import HammingIndex, ItemIndex, MatchConfig, Shingles
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_final_plan, rows_of, table, collect_sorted_values

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 40)
RIDDLE = generate_text("riddle", 16)


@pytest.mark.parametrize(("radius", "blocks"), [(0, 4), (3, 4), (9, 5), (17, 6)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(2**64, size=50, dtype=np.uint64)
    bit_flips = (
        rng.choice(64, rng.integers(radius + 3), replace=False) for _ in range(1000)
    )
    masks = np.array(
        [sum(1 << int(bit) for bit in bits) for bits in bit_flips], np.uint64
    )
    query_hashes = np.resize(indexed_hashes, 1000) ^ masks
    groups = np.arange(50) % 2
    distances = np.bitwise_count(query_hashes[:, None] ^ indexed_hashes)
    expected = [
        (i, j, distances[i, j])
        for i, j in np.argwhere((distances <= radius) & (groups == 1))
    ]
    index = HammingIndex(
        indexed_hashes, groups, MatchConfig(radius=radius, blocks=blocks)
    )
    assert list(map(tuple, index.search(query_hashes, 1))) == expected and expected


def brute_force_matches(texts, items, config):
    """Yield the best match per text and item by fingerprinting and comparing all windows."""

    def get_weighted_shingles(text):
        shingles = Shingles.of(pa.array([text]), config.shingle_words)
        return list(zip(shingles.hashes.tolist(), shingles.weights.tolist()))

    def to_multiset(shingles):
        return sum(
            (Counter({shingle: weight}) for shingle, weight in shingles), Counter()
        )

    def compute_simhash(shingles):
        return [
            sum(w if h >> bit & 1 else -w for h, w in shingles) > 0 for bit in range(64)
        ]

    def iter_passages(item):
        yield True, 0, item
        if config.excerpt_words:
            size = config.excerpt_words - config.shingle_words + 1
            if (last_offset := len(item) - size) > 0:
                offsets = [
                    *range(0, last_offset, config.excerpt_words // 4),
                    last_offset,
                ]
                yield from (
                    (False, offset, item[offset : offset + size]) for offset in offsets
                )

    def find_matching_windows(text, passage):
        for start in range(
            max(len(text) - len(passage), 0) + 1 if text and passage else 0
        ):
            window = text[start : start + len(passage)]
            similarity = (to_multiset(window) & to_multiset(passage)).total() / (
                to_multiset(window) | to_multiset(passage)
            ).total()
            if similarity >= config.similarity:
                distance = sum(
                    a != b
                    for a, b in zip(compute_simhash(window), compute_simhash(passage))
                )
                if distance <= config.radius:
                    yield similarity, start, distance

    for row, text in enumerate(map(get_weighted_shingles, texts)):
        for item_idx, item in enumerate(map(get_weighted_shingles, items)):
            candidates = [
                (is_full_item, similarity, -start, -offset, distance)
                for is_full_item, offset, passage in iter_passages(item)
                for similarity, start, distance in find_matching_windows(text, passage)
            ]
            if candidates:
                is_full_item, similarity, start, offset, distance = max(candidates)
                yield row, item_idx, -start, distance, similarity, is_full_item, -offset


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(excerpt_words=None),
        MatchConfig(2, 0.4, radius=11, blocks=4),
    ],
)
def test_window_pruning_matches_brute_force(matching):
    items = [QUESTION, RIDDLE, "so so so so so so", "too short", ""]
    texts = [
        "",
        RIDDLE,
        " ".join(QUESTION.split()[4:]),
        "so so so",
        "so " * 20,
        "too short",
    ]
    for seed in range(30):
        passage = replace_random_words(items[seed % 2], seed, seed % 5)
        texts.append(
            f"{generate_text(seed, seed % 7)} {passage} {generate_text(-seed, seed % 3)}"
        )
    matches = ItemIndex(pa.array(items), matching).matches(pa.array(texts))
    matches = [
        (*m[:3], m.distance, m.similarity, m.whole, m.item_word) for m in matches
    ]
    assert (
        matches == list(brute_force_matches(texts, items, matching))
        and len(matches) > 15
    )


@pytest.mark.parametrize(
    "retyped",
    [
        lambda text: text.replace("'", "\N{RIGHT SINGLE QUOTATION MARK}"),
        lambda text: text.replace(" ", "\N{NO-BREAK SPACE}"),
        lambda text: text.replace(" ", "\N{EM DASH}"),
        lambda text: text.replace("fi", "\N{LATIN SMALL LIGATURE FI}"),
        lambda text: text.replace("fi", "\N{SOFT HYPHEN}fi"),
        lambda text: unicodedata.normalize("NFD", text.upper()),
    ],
    ids=["apostrophes", "spaces", "dashes", "ligatures", "soft hyphens", "accents"],
)
def test_matching_ignores_typographic_variants(retyped):
    item = " ".join(f"l'éfi{word}" for word in RIDDLE.split())
    (match,) = ItemIndex(pa.array([item]), MatchConfig()).matches(
        pa.array([f"«{retyped(item)}»"])
    )
    assert (match.distance, match.similarity) == (0, 1)


def test_matches_long_excerpts_and_ignores_short_ones():
    words = generate_text("exercise", 203).split()
    item = pa.array([" ".join(words)])

    def make_texts_with_excerpts(length):
        excerpts = (
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        )
        return pa.array(
            [
                f"{generate_text('before')} {excerpt} {generate_text('after')}"
                for excerpt in excerpts
            ]
        )

    matches = ItemIndex(item, MatchConfig()).matches(make_texts_with_excerpts(24))
    assert [(m.row, m.whole, m.similarity) for m in matches] == [
        (n, False, 1) for n in range(180)
    ]
    assert all(
        match.item_word - match.row == match.first_word - 80 for match in matches
    )
    assert ItemIndex(item, MatchConfig()).matches(make_texts_with_excerpts(10)) == []
    assert (
        ItemIndex(item, MatchConfig(excerpt_words=None)).matches(
            make_texts_with_excerpts(24)
        )
        == []
    )


def test_matches_item_in_script_without_spaces():
    # Synthetic sequences of Han characters.
    before, item, after = (
        "".join(map(chr, range(start, start + 18)))
        for start in (0x4E00, 0x5E00, 0x6E00)
    )
    index = ItemIndex(pa.array([item]), MatchConfig())
    (match,) = index.matches(pa.array([before + after, before + item + after]))
    assert (match.row, match.first_word, match.similarity) == (1, 18, 1)


def test_long_item_is_verified_once_instead_of_per_window():
    item = generate_text("book", 30_000)
    (match,) = ItemIndex(pa.array([item]), MatchConfig()).matches(
        pa.array(
            [
                f"{generate_text('before', 20_000)} {replace_random_words(item, 1, 50)} {generate_text('after', 20_000)}"
            ]
        )
    )
    assert (match.first_word, match.n_words) == (20_000, 30_000)


@pytest.mark.parametrize(
    "part_bytes", [1 << 22, 400], ids=["one part", "several parts"]
)
def test_finds_contamination_at_any_position_without_flagging_clean_rows(
    spark, part_bytes
):
    uppercased_item = " ".join(f"{word.upper()}!!" for word in RIDDLE.split())
    contaminated_rows = [
        (1, f"{generate_text('far', 40_000)} Q:{QUESTION}"),
        (2, f"{uppercased_item}\n{replace_random_words(QUESTION, 1, 1)}"),
        (None, RIDDLE),
    ]
    rows = [
        *contaminated_rows,
        contaminated_rows[1],
        (3, " ".join(QUESTION.split()[:10])),
        *make_edge_case_rows(),
    ]
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        (7, QUESTION),
        (7, QUESTION),
        (None, RIDDLE),
        (8, None),
        (9, "one"),
    )

    result_rows = find_contamination(
        documents(spark, rows), items_df, part_bytes=part_bytes
    ).collect()

    assert len(result_rows) == len(rows)
    matches = {
        row.doc_id: [
            (match.item_id, match.first_word, match.n_words) for match in row.matches
        ]
        for row in result_rows
        if row.contaminated
    }
    assert matches == {
        1: [(7, 40_001, 40)],
        2: [(None, 0, 16), (7, 16, 40)],
        None: [(None, 0, 16)],
    }


def test_drop_contaminated_preserves_schema_without_shuffle(spark):
    input_df = documents(
        spark, [(1, QUESTION), (2, generate_text(2)), (3, None)]
    ).checkpoint()
    clean_df = drop_contaminated(input_df, table(spark, ITEMS_SCHEMA, (1, QUESTION)))
    assert (clean_df.dtypes, collect_sorted_values(clean_df, "doc_id")) == (
        input_df.dtypes,
        [2, 3],
    )
    plan = get_final_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_tables(spark):
    unmatched_df = find_contamination(
        documents(spark, [(1, QUESTION)]), table(spark, ITEMS_SCHEMA)
    )
    assert rows_of(unmatched_df) == [(1, False, [])]
    assert find_contamination(
        documents(spark, []), table(spark, ITEMS_SCHEMA, (1, QUESTION))
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, market):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = list(map(normalize_text, read_sample_rows(market, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(market, "documents")
    }
    contaminated_ids = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    result_df = queries.benchmark_decontamination(spark, market.folder)
    assert (
        collect_sorted_values(result_df.filter("contaminated"), "doc_id")
        == contaminated_ids
        and contaminated_ids
    )

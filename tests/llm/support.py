"""Synthetic corpora and plain Python reference implementations shared by the tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.sources.raw import raw_path
from tests.support import table

TEXTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """document node root text_key set_id row bin salt order position target number
    quota block training matches grading kept spans stratum words host layout piece point""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=True):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def generate_text(seed, n_words=80):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_letters))


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return null, empty, blank, short, non-ASCII and very long texts, a duplicate and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "one",
        "two  Words",
        "É é\xa0x y \0 \U0001f600 z",
    ]
    texts += ["w" * 200_000, generate_text("long", 30_000), generate_text("twice")]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text("nameless")), (None, None)]


def with_conflicting_columns(df):
    """Add columns whose names and types could conflict with an operator's internals."""
    extra_columns = (
        f"map('k', '{name}') AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
    )
    return df.selectExpr("*", *extra_columns)


def documents(spark, rows):
    """Build a three-partition DataFrame from (id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(table(spark, TEXTS_SCHEMA, *rows).repartition(3))


def read_sample_rows(delivery, table_name):
    return pq.read_table(raw_path(delivery.folder, table_name)).to_pylist()


def run_corpus_sql(delivery, query):
    connection = duckdb.connect()
    connection.read_parquet(raw_path(delivery.folder, "documents")).create_view(
        "documents"
    )
    return pa.table(connection.sql(query))


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

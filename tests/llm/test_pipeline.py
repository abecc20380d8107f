from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm.packing import ID_TYPE
from marketlake.llm.queries import PACKING_VOCABULARY
from marketlake.llm.tables import (
    SCHEMAS,
    read_table,
    write_staging_table,
    get_tokenizer_path,
)
from marketlake.sources.raw import raw_path
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, table

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100)}
# Synthetic documents that exercise each cleaning stage.
DEFECTIVE_DOCS = {
    200: f"{generate_text('rude', 150)} you oaf",
    201: generate_text("noise", 150).replace(" ", "$$$ "),
    202: None,
    203: CLEAN_DOCS[5].replace(" ", "\n", 1),
    204: replace_random_words(CLEAN_DOCS[6], 1, 2),
    205: f"{generate_text('leak', 60)} {BENCHMARK_ITEM} {generate_text('more', 60)}",
    206: f"{generate_text('private', 150)} jo@example.com",
}


def write_corpus(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], *tables.get(name, [])).write.parquet(
            raw_path(folder, name)
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    toxic_docs = {
        doc_id: f"you oaf {generate_text(doc_id, 150)}" for doc_id in range(100, 130)
    }
    low_quality_docs = {
        doc_id: generate_text(doc_id, 150).replace(" ", "$$$ ")
        for doc_id in range(130, 160)
    }
    rows = [
        *{**CLEAN_DOCS, **toxic_docs, **low_quality_docs, **DEFECTIVE_DOCS}.items(),
        (7, CLEAN_DOCS[7]),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "hot", text and len(text)) for doc_id, text in rows
        ],
        labels=[
            (doc_id, int(doc_id not in low_quality_docs), int(doc_id in toxic_docs))
            for doc_id in range(160)
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_stages_drop_expected_documents_and_pack_the_rest(spark, folder):
    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    input_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_texts = dict(rows_of(docs_df, "doc_id", "text"))
        docs_df = write_staging_table(stage(spark, docs_df, folder), name).rows
        dropped_ids_by_stage[name] = sorted(
            input_texts.keys() - dict(rows_of(docs_df, "doc_id", "text")).keys()
        )
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids_by_stage == {
        "quality_classifier": [*range(100, 160), 200, 201, 202],
        "jaccard_join": [203, 204],
        "benchmark_decontamination": [205],
        "personal_data": [],
    }

    tokens_by_doc = defaultdict(list)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    for doc_id, _, piece in rows_of(pieces_df, "doc_id", "start", "ids"):
        tokens_by_doc[doc_id] += np.frombuffer(piece, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_VOCABULARY)))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded_texts == {
        **CLEAN_DOCS,
        206: f"{generate_text('private', 150)} [EMAIL]",
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert pieces_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        pieces_df.columns
    )

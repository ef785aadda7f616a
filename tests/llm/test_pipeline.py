"""Corpus pipeline tests. The abusive text is synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgercheck.llm.tokenizing import TOKEN_ID_DTYPE
from ledgercheck.scratch import materialize
from tests.compare import sorted_column_values
from tests.llm.samples import random_text, write_corpus

FOOTER = random_text(1, 5)
ITEM = random_text(2, 30)
ARTICLE = random_text(3, 2000)
ROWS = [
    (1, f"{random_text(4, 50)}\n{FOOTER}\nYou are an utter imbecile."),
    (2, f"{random_text(5, 50)}\n{FOOTER}"),
    (2, f"{random_text(5, 50)}\n{FOOTER}"),
    (3, f"{FOOTER}\n{random_text(6, 50)}"),
    (4, ARTICLE),
    (5, f"{ARTICLE} again"),
    (6, f"{random_text(7, 50)} {ITEM}"),
    (7, None),
    (8, ""),
    (9, random_text(8, 50_000)),
    (None, "no id"),
]


@pytest.fixture
def corpus(spark, documents, tmp_path):
    def write(rows):
        column_types = {"lang": "string", "source": "string", "n_chars": "long"}
        null_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in column_types.items()
        }
        return write_corpus(
            tmp_path,
            documents=documents(rows).withColumns(null_columns),
            labels=spark.createDataFrame([(2, 0)], "doc_id long, toxic int"),
            benchmark=spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
        )

    return write


def test_each_stage_processes_previous_stage_output(spark, corpus):
    source_dir = corpus(ROWS)
    docs_df = original_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == original_df.dtypes
        doc_ids_by_stage.append(sorted_column_values(docs_df, "doc_id"))
    nontoxic_ids = [2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert doc_ids_by_stage == [
        nontoxic_ids,
        nontoxic_ids,
        [2, 3, 4, 6, 7, 9],
        [2, 3, 4, 7, 9],
    ]
    assert all(row.n_chars == (row.text and len(row.text)) for row in docs_df.collect())


def test_packed_sequences_match_cleaned_texts(spark, corpus, token_ids):
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, corpus(ROWS)).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE)
        )
    cleaned_texts = {
        2: ROWS[1][1],
        3: random_text(6, 50),
        4: ARTICLE,
        7: None,
        9: ROWS[9][1],
    }
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1] for doc_id, text in cleaned_texts.items()
    }


def test_handles_empty_input(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()

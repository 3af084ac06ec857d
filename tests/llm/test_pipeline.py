"""Test the five pipeline stages end to end on injected cases. The low-quality text and credential are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from hitboard.llm import plans
from hitboard.llm.secret_scan import MASK
from hitboard.llm.segments import get_tokenizer_path
from hitboard.workspace import materialize
from tests.llm.made_up import (
    replace_random_words,
    generate_low_quality_text,
    generate_prose,
    random_token,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, score string"


def write_tables(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, "crawl" if doc_id else None, len(text or ""), "a", "b")
        for doc_id, text in texts
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    secret = random_token(0, 40)
    texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)} | {
        doc_id: generate_low_quality_text(doc_id, 80) for doc_id in range(60, 84)
    }
    texts |= {
        100: texts[1],
        101: replace_random_words(texts[2], 0, 1),
        102: f'{generate_prose(102, 150)} token = "{secret}"',
    }
    texts |= {103: None, None: generate_prose(104, 5000)}
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(5, 80)] + [(103, 1)]
    folder = write_tables(spark, tmp_path, [*texts.items(), (3, texts[3])], labels)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")

    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(60, 84), [1], [101], []), strict=False
    ):
        result_df = materialize(stage(spark, docs_df, folder))
        expected_ids -= set(dropped_ids)
        assert (
            result_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in result_df.collect()} == expected_ids
        )
        docs_df = result_df
    texts[102] = texts[102].replace(secret, MASK)
    cleaned_rows = docs_df.collect()
    assert len(cleaned_rows) == len(expected_ids)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text or ""))
        for row in cleaned_rows
    )

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).orderBy("start").collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(plans.PACKING_TOKENIZER))
    for row in cleaned_rows:
        packed_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == row.doc_id), "<u4"
        )
        assert packed_ids.tolist() == [
            *tokenizer.encode(row.text or "").ids,
            plans.END_ID,
        ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        .select("sequence_id", "ids")
        .isEmpty()
    )

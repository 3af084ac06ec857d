"""Byte-level BPE for document DataFrames: encoding, decoding, and incremental re-encoding after edits.

All operations are map-only. ``ids`` and ``last_tokens`` are binary columns of little-endian unsigned
32-bit integers. The vocabulary is shipped with the job, so executors don't need the vocabulary file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from hitboard.llm.arrays import bounded_batches, pack_rows, unpack_rows
from hitboard.llm.documents import select_texts, text_or_empty
from hitboard.llm.prefix_bpe import PrefixEncoder, Vocabulary
from hitboard.llm.segments import TOKEN_ID, WorkerSingleton, SegmentEncoder

_Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 2**22
_DECODED_SCHEMA = "doc_id bigint, ids binary, decoded binary"
_INCREMENTAL_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "ids": pa.binary(),
        "last_tokens": pa.binary(),
    }
)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching tiktoken's ``encode_ordinary``. Empty text has no ids."""
    return select_texts(docs).mapInArrow(
        _make_batch_encoder(docs.sparkSession, vocabulary), "doc_id bigint, ids binary"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes per row. The bytes may contain partial characters.

    Null ``ids`` are treated as empty. An unknown token id fails the job, as it indicates a vocabulary mismatch.
    """
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return ids_df.mapInArrow(_make_batch_decoder(vocabulary), _DECODED_SCHEMA)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker per task instead of two."""
    encode = _make_batch_encoder(docs.sparkSession, vocabulary)
    decode = _make_batch_decoder(vocabulary)
    return select_texts(docs).mapInArrow(
        lambda batches: decode(encode(batches)), _DECODED_SCHEMA
    )


def encode_for_editing(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``text``, ``ids`` and ``last_tokens`` (the last token of each byte prefix) per row."""
    initial_df = select_texts(docs).selectExpr(
        "doc_id", "'' AS text", "X'' AS last_tokens", "text AS new_text"
    )
    return reencode_documents(initial_df, vocabulary)


def reencode_documents(edited_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally re-encode ``encode_for_editing`` output from its ``new_text``, returning the same schema.

    Only appended bytes and the pieces from the first change to the last are re-encoded. The result
    is identical to a full encoding. Rows with null ``last_tokens`` are encoded from scratch.
    """
    worker_encoder = WorkerSingleton(
        edited_df.sparkSession, lambda: PrefixEncoder(vocabulary)
    )

    def reencode_row(row: dict) -> dict:
        encoder = worker_encoder.get()
        text = row["new_text"]
        table = encoder.table(
            text, row["text"], np.frombuffer(row["last_tokens"], TOKEN_ID).tolist()
        )
        ids, last_tokens = (
            np.array(x, TOKEN_ID).tobytes()
            for x in (encoder.ids_from_table(text, table), table)
        )
        return {
            "doc_id": row["doc_id"],
            "text": text,
            "ids": ids,
            "last_tokens": last_tokens,
        }

    def reencode_batches(batches: _Batches) -> _Batches:
        for batch in bounded_batches(batches, "new_text", _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                [reencode_row(row) for row in batch.to_pylist()], _INCREMENTAL_SCHEMA
            )

    return edited_df.select(
        expr("bigint(doc_id) AS doc_id"),
        when(isnull("last_tokens"), "").otherwise(text_or_empty()).alias("text"),
        expr("coalesce(last_tokens, X'') AS last_tokens"),
        expr("coalesce(new_text, '') AS new_text"),
    ).mapInArrow(
        reencode_batches, "doc_id bigint, text string, ids binary, last_tokens binary"
    )


def _make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[_Batches], _Batches]:
    def build_encoder() -> SegmentEncoder:
        prefix_encoder = PrefixEncoder(vocabulary)
        return SegmentEncoder(
            lambda segments: [prefix_encoder.encode(segment) for segment in segments]
        )

    encoder = WorkerSingleton(spark, build_encoder)

    def encode_batches(batches: _Batches) -> _Batches:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack_rows(*encoder.get().encode(batch["text"])),
                }
            )

    return encode_batches


def _make_batch_decoder(vocabulary: Vocabulary) -> Callable[[_Batches], _Batches]:
    id_to_token = {
        rank: token.encode("latin-1") for token, rank in vocabulary.ranks.items()
    }
    # The last entry is a null sentinel for all out-of-range ids.
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )

    def decode_batches(batches: _Batches) -> _Batches:
        for batch in bounded_batches(batches, "ids", _BATCH_BYTES):
            ids, row_offsets = unpack_rows(batch["ids"], TOKEN_ID)
            decoded_tokens = tokens.take(np.minimum(ids, len(tokens) - 1))
            if decoded_tokens.null_count:
                raise ValueError("some ids are not in the vocabulary")
            decoded_bytes, token_offsets = unpack_rows(decoded_tokens, np.uint8)
            yield batch.append_column(
                "decoded", pack_rows(decoded_bytes, token_offsets[row_offsets])
            )

    return decode_batches

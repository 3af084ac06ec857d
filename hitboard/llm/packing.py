"""Tokenizing documents and packing them into training sequences with little padding.

Only the histogram of lengths, at most one row per possible length, leaves the cluster. The plan made
from it says which seats the first, second, third piece of each length take, and the pieces find
their seats by a join.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from hitboard import tuning
from hitboard.llm.arrays import (
    bounded_batches,
    sizes_to_offsets,
    pack_rows,
    concat_ranges,
)
from hitboard.llm.documents import select_texts
from hitboard.llm.packing_plan import Layout, plan_with_splits
from hitboard.llm.segments import (
    TOKEN_ID,
    WorkerSingleton,
    SegmentEncoder,
    encode_whole,
)
from hitboard.workspace import materialize

_BATCH_BYTES = 2**22
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)
_STRIPES_PER_TASK = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    by_word: bool = True,
) -> DataFrame:
    """Each row's token ids and then ``end_id``, cut into full windows and one shorter rest.

    A piece has ``doc_id``, the number of ids before it (``start``), its ``length``, the document's
    number of ids (``doc_tokens``), and its ``ids`` as little-endian unsigned 32-bit integers. A null
    or empty text is the end id alone. The tokenizer is a file of the ``tokenizers`` library. Pass
    ``by_word=False`` for one whose tokens can reach across words; that is several times slower.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(
        docs.sparkSession, lambda: _make_encoder(definition, by_word)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.get()(batch["text"])
            totals = np.diff(offsets) + 1
            counts = -(-totals // window)
            rows = np.repeat(np.arange(len(batch)), counts)
            starts = concat_ranges(np.zeros_like(counts), counts) * window
            lengths = np.minimum(totals[rows] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": totals[rows],
                    "ids": pack_rows(
                        np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
                    ),
                }
            )

    return select_texts(docs).mapInArrow(cut, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    window: int = 2048,
    max_padding: float = 0.02,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """The ``columns`` of every piece, with its ``sequence_id`` and ``offset``, which replace any of those names.

    A piece needs a ``length`` from 1 to ``window``. Sequences are numbered from 0 and filled from
    offset 0 without gaps. Pieces of equal length are seated in the order of a hash of their columns,
    so the result doesn't depend on the order of the rows, and each repeat of a row gets a seat of its own.

    Pieces stay whole unless their lengths would leave more than ``max_padding`` of the sequences empty.
    Only then are some cut further, which needs their ``start`` and ``ids`` and computes them again.
    The ``columns`` are taken after that, and only they are stored and shuffled.
    """
    stored = _materialize_pieces(pieces, columns)
    if not stored.filter(
        ~coalesce(col("length").between(1, window), lit(False))
    ).isEmpty():
        raise ValueError(f"every length must lie between 1 and {window}")
    histogram = dict(stored.groupBy("length").count().collect())
    cuts, layouts = plan_with_splits(histogram, window, max_padding)
    if cuts:
        stored = _materialize_pieces(_split_pieces(pieces, cuts), columns)
        histogram = dict(stored.groupBy("length").count().collect())
    seats = pieces.sparkSession.createDataFrame(_build_placement_table(layouts))
    return (
        _with_rank_in_length(stored, histogram, window)
        .join(broadcast(seats), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """One row per sequence: ``sequence_id``, its padded ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    padding = lit(np.full(window, pad_id, TOKEN_ID).tobytes())
    in_order = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    joined = aggregate("pieces.ids", lit(b""), lambda head, tail: concat(head, tail))
    return (
        packed.groupBy("sequence_id")
        .agg(in_order.alias("pieces"))
        .select(
            "sequence_id",
            substring(concat(joined, padding), 1, window * TOKEN_ID.itemsize).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _make_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    # A task has one core, but the library would start a thread for every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_all(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return (
        SegmentEncoder(encode_all).encode
        if by_word
        else functools.partial(encode_whole, encode_all=encode_all)
    )


def _materialize_pieces(
    pieces: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    narrow = pieces.drop("sequence_id", "offset").select(
        col("length").cast("bigint"), struct(*columns)
    )
    return materialize(
        narrow.toDF("length", "piece").withColumn("lot", xxhash64("piece"))
    )


def _split_pieces(pieces: DataFrame, cuts: Mapping[int, Sequence[int]]) -> DataFrame:
    parts = [
        {"length": length, "part": {"skip": sum(sizes[:number]), "size": size}}
        for length, sizes in cuts.items()
        for number, size in enumerate(sizes)
    ]
    skip = coalesce("part.skip", lit(0))
    size = coalesce("part.size", "length")
    ids = substr("piece.ids", skip * TOKEN_ID.itemsize + 1, size * TOKEN_ID.itemsize)
    part = (
        col("piece")
        .withField("start", col("piece.start") + skip)
        .withField("length", size)
    )
    return (
        pieces.select("length", struct("*").alias("piece"))
        .join(
            broadcast(pieces.sparkSession.createDataFrame(pa.Table.from_pylist(parts))),
            "length",
            "left",
        )
        .select(part.withField("ids", ids).alias("piece"))
        .select("piece.*")
    )


def _build_placement_table(layouts: Sequence[Layout]) -> pa.Table:
    """One row for each run of equal lengths in a layout: which ranks of that length it takes, and where."""
    seats, taken, first_sequence = [], Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, run in itertools.groupby(lengths):
            count = len(list(run))
            seats.append(
                (
                    length,
                    taken[length],
                    taken[length] + count * repeats,
                    first_sequence,
                    offset,
                    count,
                )
            )
            taken[length] += count * repeats
            offset += count * length
        first_sequence += repeats
    return pa.table(
        list(np.array(seats, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        list(_PLACEMENT_COLUMNS),
    )


def _with_rank_in_length(
    pieces: DataFrame, histogram: dict[int, int], window: int
) -> DataFrame:
    """Number the pieces of each length from 0. A frequent length is numbered in stripes, by many tasks.

    There are at most as many stripes as lengths plus a few for each task, which bounds what is broadcast.
    """
    stripes = _STRIPES_PER_TASK * tuning.shuffle_partitions(pieces.sparkSession)
    stripe_rows = sum(histogram.values()) // stripes + 1
    by_length = ", ".join(
        str(histogram.get(length, 0) // stripe_rows + 1) for length in range(window + 1)
    )
    # Stripes are ranges of the hash, so that their number doesn't change the order.
    striped = pieces.withColumn(
        "stripe",
        expr(f"floor((lot / {2.0**64}D + 0.5D) * array({by_length})[int(length)])"),
    )
    before = F.sum("count").over(Window.partitionBy("length").orderBy("stripe")) - col(
        "count"
    )
    shifts = (
        striped.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", before.alias("shift"))
    )
    place = row_number().over(Window.partitionBy("length", "stripe").orderBy("lot"))
    return striped.join(broadcast(shifts), ["length", "stripe"]).withColumn(
        "rank", col("shift") + place - 1
    )

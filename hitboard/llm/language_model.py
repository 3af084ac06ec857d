"""Document scoring with a class-based log-bilinear language model over the full corpus vocabulary.

The vocabulary grows with the corpus and is too large for an output layer, so the model has two factors.
The network predicts a token's class from the preceding classes: each very frequent word has its own
class, and other words are grouped by their two-character suffix. Within a class, word probabilities use
add-one smoothing, and all unseen words share a single entry with a count of 0. The counts stay in a
DataFrame, and each chunk of documents looks up its own words with a join.

Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with one end-of-text token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    right,
    when,
    xxhash64,
)

from hitboard.llm.arrays import (
    bounded_batches,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from hitboard.llm.documents import partition_into_chunks, select_texts
from hitboard.llm.log_bilinear import LogBilinear
from hitboard.llm.words import Words, split_words
from hitboard.operators.joins import broadcast_if_small
from hitboard.workspace import materialize

_BATCH_BYTES = 2**23
_SUFFIX_LENGTH = 2
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_SLICES_PER_EPOCH = 3
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class WordClasses(NamedTuple):
    """Word classes in id order: end-of-text, frequent ``words``, frequent suffixes (``endings``), and a fallback."""

    words: list[str]
    endings: list[str]

    @property
    def size(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        word_idx = pc.index_in(words, pa.array(self.words, pa.string()))
        suffix_idx = pc.index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH),
            pa.array(self.endings, pa.string()),
        )
        return (
            pc.coalesce(
                word_idx, pc.add(suffix_idx, len(self.words)), self.size - 2
            ).to_numpy()
            + 1
        )

    def sequence(self, words: Words, context: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the class ids of all texts, each with start padding and an end token, and the token positions."""
        offsets = sizes_to_offsets(words.per_text + context + 1)
        token_starts = offsets[:-1] + context
        sequence = np.full(offsets[-1], self.size)
        sequence[concat_ranges(token_starts, words.per_text)] = self.of(words.distinct)[
            words.codes
        ]
        sequence[offsets[1:] - 1] = 0
        return sequence, concat_ranges(token_starts, words.per_text + 1)


class LanguageModel(NamedTuple):
    """A trained model: materialized ``counts`` per ``word``, token totals, smoothed class counts, and the network."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    classes: WordClasses
    class_weights: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    n_words: int = 127,
    n_suffixes: int = 127,
    context: int = 4,
    dimensions: int = 16,
    epochs: int = 2,
) -> LanguageModel:
    """Count all tokens in the documents and train the network on all of them for ``epochs`` epochs.

    Each epoch processes the documents in a few slices. Each task trains on its partition of a slice,
    starting from the shared parameters. The results are averaged on the cluster, and only that fixed-size
    average is collected to the driver. Scoring time is proportional to ``n_words + n_suffixes``, the
    number of single-word and suffix classes.
    """
    texts = select_texts(docs)
    counts = materialize(
        texts.select("text")
        .mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size, n_docs = (
        counts.select(
            F.sum("count"),
            count("*"),
            F.sum(when(col("word") == _END_TOKEN, col("count"))),
        )
        .fillna(0)
        .first()
    )

    words = counts.filter(col("word") != _END_TOKEN).select(
        "word", (col("count") + 1).alias("weight")
    )
    top_words = _heaviest(words, n_words)
    by_suffix = words.filter(~col("word").isin(list(top_words))).groupBy(
        right("word", lit(_SUFFIX_LENGTH))
    )
    top_suffixes = _heaviest(by_suffix.sum("weight").toDF("word", "weight"), n_suffixes)
    remainder = (
        n_tokens
        + vocab_size
        - (n_docs and n_docs + 1)
        - sum(top_words.values())
        - sum(top_suffixes.values())
    )
    weights = np.array(
        [
            n_docs + 1,
            *top_words.values(),
            *(w + 1 for w in top_suffixes.values()),
            remainder + 1,
        ],
        float,
    )

    classes = WordClasses(list(top_words), list(top_suffixes))
    network = LogBilinear(weights / weights.sum(), context, dimensions)
    for step in range(epochs * _SLICES_PER_EPOCH if n_tokens else 0):
        in_slice = (
            pmod(xxhash64("doc_id", "text"), lit(_SLICES_PER_EPOCH))
            == step % _SLICES_PER_EPOCH
        )
        network = _trained_further(
            network, classes, texts.filter(in_slice).select("text"), step
        )
    return LanguageModel(counts, n_tokens, vocab_size, classes, weights, network)


def score_documents(
    docs: DataFrame, model: LanguageModel, chunk_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the in-vocabulary token count (``n_known``) and two scores per row.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the same under an add-one
    unigram model, with token probability ``(count + 1) / (train_tokens + distinct_tokens + 1)``. A text
    without words has only the end-of-text token. If the training set was empty, every token is unknown.
    """
    chunked_df, _ = partition_into_chunks(select_texts(docs), chunk_bytes)
    chunks = chunked_df.groupBy("chunk")
    # Each word is looked up once per chunk, so even the most frequent word does not skew the join.
    chunk_words = chunks.applyInArrow(_distinct_words, "chunk int, word string")
    word_counts = chunk_words.join(broadcast_if_small(model.counts), "word")
    serializable_model = model._replace(counts=None)
    return chunks.cogroup(word_counts.groupBy("chunk")).applyInArrow(
        lambda chunk, counts: _score_chunk(chunk, counts, serializable_model),
        _SCORE_SCHEMA,
    )


def _tokenize_lowercase(batch: pa.RecordBatch | pa.Table) -> Words:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", _BATCH_BYTES):
        words = _tokenize_lowercase(batch)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _heaviest(weights_df: DataFrame, most: int) -> dict[str, int]:
    return dict(weights_df.orderBy(desc("weight"), "word").limit(most).collect())


def _trained_further(
    network: LogBilinear, classes: WordClasses, texts: DataFrame, seed: int
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_state(network.state)
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            sequence, positions = classes.sequence(
                _tokenize_lowercase(batch), replica.context
            )
            replica.train(sequence, positions, rng)
            n_tokens += len(positions)
        if n_tokens:
            indices = np.arange(replica.state.size)
            values = replica.state.ravel().astype(np.float64)
            yield pa.record_batch(
                {
                    "cell": indices,
                    "value": values,
                    "tokens": np.full_like(indices, n_tokens),
                }
            )

    averaged = (
        texts.mapInArrow(train_partition, "cell bigint, value double, tokens bigint")
        .groupBy("cell")
        .agg(expr("sum(value * tokens) / sum(tokens) AS value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        network.with_state(averaged["value"].to_numpy().reshape(network.state.shape))
        if len(averaged)
        else network
    )


def _distinct_words(chunk: pa.Table) -> pa.Table:
    distinct = _tokenize_lowercase(chunk).distinct
    return pa.table(
        {"chunk": pa.repeat(chunk["chunk"][0], len(distinct)), "word": distinct}
    )


def _score_chunk(chunk: pa.Table, vocab: pa.Table, model: LanguageModel) -> pa.Table:
    words = _tokenize_lowercase(chunk)
    counts = (
        vocab["count"]
        .take(pc.index_in(words.distinct, vocab["word"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )
    n_tokens = words.per_text + 1
    end_weight = model.class_weights[0]

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[words.codes], words.offsets)

    class_log_probs = model.network.log_probabilities(
        *model.classes.sequence(words, model.network.context)
    )
    word_log10_probs = np.log10(
        (counts + 1) / model.class_weights[model.classes.of(words.distinct)]
    )
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "n_known": sum_per_doc(counts > 0) + (end_weight > 1),
            "base_score": sum_per_doc(np.log10((counts + 1) / smoothed_total))
            + np.log10(end_weight / smoothed_total),
            "score": row_sums(class_log_probs, sizes_to_offsets(n_tokens)) / np.log(10)
            + sum_per_doc(word_log10_probs),
        }
    )

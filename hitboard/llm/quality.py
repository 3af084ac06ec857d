"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features are unigrams and bigrams of both words and word shapes, such as ``Aa.`` or ``A!``. A word
that repeats the previous word gets a dedicated shape. Shape features let a few hundred labelled
examples generalize to unseen words. Each feature value is the square root of its relative
frequency in the text, so that long and short texts are comparable.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col

from hitboard.llm.arrays import (
    bounded_batches,
    unique_per_row,
    mix64,
    pack_rows,
    row_sums,
    unpack_rows,
)
from hitboard.llm.documents import partition_into_chunks, select_texts, text_or_empty
from hitboard.llm.words import hash_strings, split_words
from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize, scratch_block, get_table_size

_FEATURE_BITS = 18
_INTERCEPT_INDEX = 2**_FEATURE_BITS
_BATCH_BYTES = 2**20
_TRAINING_CHUNK_BYTES = 2**23
_LOCAL_PASSES_PER_EPOCH = 3


def _build_character_classes() -> np.ndarray:
    classes = np.arange(256, dtype=np.uint8)
    classes[128:] = ord("a")
    for characters in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(characters.encode())] = ord(characters[0])
    return classes


_CLASS_OF_BYTE = _build_character_classes()


class Ftrl(NamedTuple):
    """FTRL optimizer with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative loss; most are exactly 0."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place from one training example."""
        z, n = state[0][features], state[1][features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0][features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][features] = updated_n


class QualityModel(NamedTuple):
    """One weight per hashed feature, followed by the intercept. ``examples`` is the training set size."""

    weights: np.ndarray
    examples: int

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is high quality."""

        def predict_scores(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for batch in bounded_batches(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            ):
                features, values, offsets = hashed_ngrams(batch["text"])
                margins.append(
                    row_sums(self.weights[features] * values, offsets)
                    + self.weights[_INTERCEPT_INDEX]
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return arrow_udf(predict_scores, "double")(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, epochs: int = 3, ftrl: Ftrl = Ftrl()
) -> QualityModel:
    """Train on all labelled documents. ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    In each epoch, every chunk trains from the shared state and the results are averaged on the
    cluster; only the fixed-size average is collected to the driver. Null labels and null ids are
    ignored, and multiple labels for one id are averaged. With no training examples, the model
    scores every text 0.5.
    """
    state = np.zeros((2, _INTERCEPT_INDEX + 1))
    with scratch_block(docs.sparkSession):
        mean_labels = materialize(
            labels.selectExpr("bigint(doc_id) AS doc_id", "double(quality) AS label")
            .dropna()
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        examples = materialize(lookup_join(select_texts(docs), mean_labels, ["doc_id"]))
        num_examples = get_table_size(examples).rows
        chunks = partition_into_chunks(examples, _TRAINING_CHUNK_BYTES)[0].groupBy(
            "chunk"
        )
        for _ in range(epochs if num_examples else 0):
            # Materializing the average releases this epoch's shuffle files before the next epoch starts.
            deltas = materialize(
                chunks.applyInArrow(
                    lambda chunk: _train_on_chunk(chunk, state, ftrl),
                    "feature bigint, z double, n double",
                )
                .groupBy("feature")
                .agg(
                    (F.sum("z") / num_examples).alias("z"),
                    (F.sum("n") / num_examples).alias("n"),
                )
            ).toArrow()
            state[:, deltas["feature"].to_numpy()] += [
                deltas["z"].to_numpy(),
                deltas["n"].to_numpy(),
            ]
    return QualityModel(ftrl.weights(*state).astype(np.float32), num_examples)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row, using only the text. Texts with no words get the intercept-only score."""
    return select_texts(docs).select("doc_id", model.score(col("text")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. A model trained on no examples keeps all rows."""
    return (
        docs.filter(model.score(text_or_empty()) >= threshold)
        if model.examples
        else docs
    )


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize texts as L2-normalized sparse rows, returning feature indices, values and row offsets."""
    words = split_words(texts)
    first_word_indices = words.offsets[:-1][words.per_text > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[first_word_indices] = 0
        return shifted

    word_hashes = hash_strings(pc.ascii_lower(words.distinct))[0][words.codes]
    shape_hashes = _shape_hashes(words.distinct)[words.codes]
    shape_hashes[word_hashes == lag(word_hashes)] = 1
    ngrams = np.empty((len(words.codes), 4), np.int32)
    for column, hashes in enumerate((word_hashes, shape_hashes)):
        ngrams[:, 2 * column] = hashes >> (64 - _FEATURE_BITS)
        ngrams[:, 2 * column + 1] = (mix64(lag(hashes)) + hashes) >> (
            64 - _FEATURE_BITS
        )
    features, counts, offsets = unique_per_row(ngrams.ravel(), 4 * words.offsets)
    frequencies = counts / np.repeat(4 * words.per_text, np.diff(offsets))
    return features, np.sqrt(frequencies, dtype=np.float32), offsets


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: its sequence of character classes, with consecutive repeats collapsed."""
    content, offsets = unpack_rows(words, np.uint8)
    classes = _CLASS_OF_BYTE[content]
    is_run_start = classes != np.roll(classes, 1)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    shapes = pack_rows(
        classes[starts], np.searchsorted(starts, offsets)
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[1][shapes.indices.to_numpy()]


def _train_on_chunk(chunk: pa.Table, initial_state: np.ndarray, ftrl: Ftrl) -> pa.Table:
    """Train on one chunk and return the state deltas, weighted by the chunk's example count."""
    examples = []
    sorted_chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    for batch in bounded_batches(sorted_chunk.to_batches(), "text", _BATCH_BYTES):
        features, values, offsets = hashed_ngrams(batch["text"])
        for start, end, label in zip(
            offsets, offsets[1:], batch["label"].to_pylist(), strict=False
        ):
            examples.append((features[start:end], values[start:end], label))

    state = initial_state.copy()
    rng = np.random.default_rng(0)
    for _ in range(_LOCAL_PASSES_PER_EPOCH):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            ftrl.learn(
                state,
                np.append(features, _INTERCEPT_INDEX),
                np.append(values, 1.0),
                label,
            )
    updated_features = np.flatnonzero(state[1] != initial_state[1])
    z, n = (state[:, updated_features] - initial_state[:, updated_features]) * len(
        examples
    )
    return pa.table({"feature": updated_features, "z": z, "n": n})


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)

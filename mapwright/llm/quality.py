"""Score text quality with a byte-level convolutional network.

Each text is split into overlapping byte chunks. Each chunk is embedded, convolved and max-pooled,
and a hidden layer maps the pooled features to a logit. The mean logit across chunks gives the
text's probability. Pooling per chunk lets the network detect features that are *absent* from a
span, which is how it recognizes a single word repeated many times.

With only a few labeled examples of repetitive text, the network would overfit to their words.
Training therefore adds synthetic negatives by repeating a short byte span from arbitrary texts. It
also truncates some texts, so the network does not learn a spurious correlation between length and
label from the few short examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mapwright.llm.batches import (
    Converter,
    expand_counts,
    map_batches,
    sizes_to_offsets,
    to_binary,
    to_bytes,
)
from mapwright.llm.rows import named
from mapwright.llm.training import Adam, Weights, bounded_sample, sigmoid

EMBEDDING_SIZE = 12
NUM_FILTERS = 32
FILTER_WIDTH = 6
HIDDEN_UNITS = 24
# Chunks overlap so that every span of FILTER_WIDTH bytes is fully contained in one chunk.
CHUNK_STRIDE = 192
CHUNK_BYTES = CHUNK_STRIDE + FILTER_WIDTH - 1
# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

TEXTS_PER_STEP = 32
CHUNKS_PER_STEP = 2
REPEATED_SAMPLES_PER_STEP = 3
MAX_REPEAT_BYTES = 24
TRUNCATIONS_PER_STEP = 8
MIN_TRUNCATED_BYTES = 24
# Sized so that the feature maps of one batch fit in the CPU cache.
CHUNK_BATCH_SIZE = 12


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained text quality classifier; see ``train_quality_model``."""

    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, using its full content at any length.

        Null is scored as an empty string, which is a single chunk of padding. The score depends
        only on the text, so duplicate rows get the same score and other columns have no effect.
        """
        return map_batches(text, self._start_scoring, "double")

    def _start_scoring(self) -> Converter:
        # Precompute the filter responses for every byte pair to halve the number of lookups.
        byte_tables = _build_filter_tables(self.weights)
        pair_tables = (byte_tables[0::2, :, None] + byte_tables[1::2, None]).reshape(
            -1, 256 * 256, NUM_FILTERS
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            chunks, offsets = split_into_chunks(texts)
            pairs = (chunks[:, :-1].astype(np.uint16) << 8 | chunks[:, 1:]).T
            pooled = [
                _convolve(
                    pair_tables, pairs[:, start : start + CHUNK_BATCH_SIZE], 2
                ).max(axis=0)
                for start in range(0, len(chunks), CHUNK_BATCH_SIZE)
            ]
            *_, logits = _forward_head(
                self.weights, np.concatenate(pooled).astype(np.float64)
            )
            return pa.array(
                sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets))
            )

        return score_batch


def train_quality_model(
    examples: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 8192,
    chunks_per_example: int = 8,
    steps: int = 800,
    negatives_per_step: int = REPEATED_SAMPLES_PER_STEP,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on texts labeled 1 (high quality) or 0 (low quality).

    Training uses at most ``max_examples`` rows, sampled by key hash, and at most
    ``chunks_per_example`` evenly spaced chunks per row; only those bytes are collected to the
    driver. Each step adds up to ``negatives_per_step`` synthetic repetitive texts as negative
    examples; set it to 0 if repetition is acceptable.

    Unlabeled rows are ignored, rows are deduplicated by key, and null text is treated as empty.
    With no examples, every text scores 0.5. Training is deterministic for the same input rows.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, offsets = split_into_chunks(texts, chunks_per_example)
        return to_binary(chunks.ravel(), offsets * CHUNK_BYTES)

    labeled_df = examples.select(
        named(key).alias("key"),
        named(text).alias("text"),
        named(label).cast("int").alias("label"),
    ).filter(col("label").isNotNull())
    sample = (
        bounded_sample(labeled_df, max_examples, "key")
        .select(
            "key",
            "label",
            map_batches("text", lambda: sample_chunks, "binary").alias("chunks"),
        )
        .toArrow()
        .sort_by("key")
    )
    data, offsets = to_bytes(sample["chunks"].combine_chunks())
    chunks = data.reshape(-1, CHUNK_BYTES)
    labels = sample["label"].to_numpy() > 0
    weights = fit_network(
        chunks, offsets // CHUNK_BYTES, labels, steps, negatives_per_step, seed
    )
    return QualityModel(weights)


def split_into_chunks(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the row offsets of each text.

    Chunks are evenly spaced from the first byte of a text to the last.
    """
    data, offsets = to_bytes(texts)
    lengths = np.diff(offsets)
    max_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = np.clip(-(-max_start // CHUNK_STRIDE) + 1, 1, max_chunks)
    text_idx, chunk_idx = expand_counts(counts)
    starts = offsets[text_idx] + max_start[text_idx] * chunk_idx // np.maximum(
        counts[text_idx] - 1, 1
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    is_text = np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None]
    chunks[short_idx] = np.where(is_text, chunks[short_idx], PAD_BYTE)
    return chunks, sizes_to_offsets(counts)


def fit_network(
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    negatives_per_step: int,
    seed: int,
) -> Weights:
    """Minimize cross-entropy over mini-batches of randomly sampled texts and chunks."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    optimizer = Adam(weights, rate=0.02, steps=steps)
    for _ in range(steps if len(labels) else 0):
        text_idx = rng.integers(len(labels), size=(TEXTS_PER_STEP, 1))
        chunk_idx = rng.integers(
            offsets[text_idx], offsets[text_idx + 1], (len(text_idx), CHUNKS_PER_STEP)
        )
        negatives = make_repetitive_chunks(chunks[chunk_idx[:negatives_per_step]], rng)
        batch = np.concatenate([chunks[chunk_idx], negatives])
        cutoffs = rng.integers(
            MIN_TRUNCATED_BYTES, CHUNK_BYTES, (TRUNCATIONS_PER_STEP, 1, 1)
        )
        np.copyto(
            batch[:TRUNCATIONS_PER_STEP],
            PAD_BYTE,
            where=np.arange(CHUNK_BYTES) >= cutoffs,
        )
        batch_labels = np.pad(labels[text_idx[:, 0]], (0, len(negatives)))
        optimizer.step(loss_and_gradients(weights, batch, batch_labels)[1])
    return weights


def make_repetitive_chunks(chunks: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fill each chunk of a (text, chunk, byte) array by repeating a short random span of it.

    Texts shorter than one chunk are dropped, since repeated padding is just an empty text.
    """
    chunks = chunks[(chunks != PAD_BYTE).all(axis=(1, 2))]
    periods = rng.integers(2, MAX_REPEAT_BYTES + 1, (*chunks.shape[:2], 1))
    starts = rng.integers(CHUNK_BYTES - periods)
    return np.take_along_axis(chunks, starts + np.arange(CHUNK_BYTES) % periods, axis=2)


def init_weights(rng: np.random.Generator) -> Weights:
    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    weights = {
        # Use small initial values so that bytes unseen in training have little effect.
        "embedding": rng.normal(0, 0.1, (256, EMBEDDING_SIZE)),
        "filters": rng.normal(
            0, fan_in**-0.5, (FILTER_WIDTH, EMBEDDING_SIZE, NUM_FILTERS)
        ),
        "filter_bias": np.zeros(NUM_FILTERS),
        "hidden": rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        "hidden_bias": np.full(HIDDEN_UNITS, 0.1),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def loss_and_gradients(
    weights: Weights, chunks: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients for a (text, chunk, byte) batch."""
    num_texts, chunks_per_text, _ = chunks.shape
    chunks = chunks.reshape(-1, CHUNK_BYTES)
    feature_maps = _convolve(_build_filter_tables(weights), chunks.T, 1)
    max_positions = feature_maps.argmax(axis=0)
    features, hidden, chunk_logits = _forward_head(weights, feature_maps.max(axis=0))
    logits = chunk_logits.reshape(num_texts, chunks_per_text).mean(axis=1)
    loss = np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    d_logits = np.repeat(sigmoid(logits) - labels, chunks_per_text) / len(chunks)
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    d_features = d_hidden @ weights["hidden"].T * (features > 0)
    # Max-pooling backpropagates each filter's gradient only to the bytes in its argmax window.
    d_tables = np.zeros((FILTER_WIDTH, 256, NUM_FILTERS), d_features.dtype)
    for tap in range(FILTER_WIDTH):
        tap_bytes = np.take_along_axis(chunks, max_positions + tap, axis=1)
        np.add.at(d_tables[tap], (tap_bytes, np.arange(NUM_FILTERS)), d_features)
    return loss, {
        "embedding": (d_tables @ weights["filters"].transpose(0, 2, 1)).sum(axis=0),
        "filters": weights["embedding"].T @ d_tables,
        "filter_bias": d_features.sum(axis=0),
        "hidden": features.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": hidden.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _build_filter_tables(weights: Weights) -> np.ndarray:
    """Precompute each byte's contribution to each filter tap, with shape (tap, byte, filter)."""
    return weights["embedding"] @ weights["filters"]


def _convolve(tables: np.ndarray, symbols: np.ndarray, dilation: int) -> np.ndarray:
    """Convolve (position, chunk) symbols into (position, chunk, filter) feature maps."""
    symbols = symbols.astype(np.intp, order="C")
    total = tables[0].take(symbols[:CHUNK_STRIDE], axis=0)
    for tap in range(1, len(tables)):
        total += tables[tap].take(symbols[tap * dilation :][:CHUNK_STRIDE], axis=0)
    return total


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the layers after pooling and return the features, hidden activations and chunk logits."""
    features = np.maximum(pooled + weights["filter_bias"], 0)
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return features, hidden, hidden @ weights["output"] + weights["output_bias"]

"""Train a toxicity classifier from confirmed positive examples and unlabelled text only.

Moderators label toxic texts, but there are no verified negatives. Non-negative positive-unlabelled
learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) does not need any. Given the fraction of toxic
texts, the *prior*, the negative-class risk is the loss of classifying all unlabelled texts as clean
minus the prior times the loss of classifying the toxic ones as clean. Overfitting drives that
estimate below zero, so it is clamped at zero.

The classifier is linear in the square roots of word and stem counts. Weights are non-negative, so
benign words cannot offset toxic ones. Longer texts match more features by chance, which is corrected
by a learned length penalty capped at one passage. Beyond that, a text is scored by its most toxic
passage, so a very long document neither dilutes toxic content nor accumulates a false positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, lit, log, make_valid_utf8

from mapwright.llm.batches import (
    Converter,
    map_batches,
    sizes_to_offsets,
    to_bytes,
    to_lists,
)
from mapwright.llm.rows import named
from mapwright.llm.training import Adam, bounded_sample, sigmoid
from mapwright.session import checkpoint, get_parallelism, run_concurrently

# Stems are word prefixes of these byte lengths. They generalise to inflections and compounds.
STEM_BYTES = range(3, 9)
# Cap feature counts so that repetition alone cannot get a text classified as toxic.
MAX_COUNT = 6
# Stride between overlapping passages, in words. Each passage is two strides long.
PASSAGE_STRIDE = 1024
# ASCII letters, digits and all non-ASCII bytes.
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# 2**64 divided by the golden ratio: an odd multiplier that scatters neighbouring values.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PREFILTER_BITS = 20
# Feature selection thresholds; see ``_select_informative_features``.
MIN_PRECISION = 0.5
MIN_EVIDENCE = 3.0
# The sample size is bounded, so additional tasks would only make partitions smaller.
SAMPLE_TASKS = 16
COUNTS_TYPE = "array<struct<feature:bigint,count:bigint>>"
TEXT_FEATURES_TYPE = f"struct<words:bigint,counts:{COUNTS_TYPE}>"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model holding the sorted hashes of the selected words and stems, and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    # Length penalty, subtracted in full from the logit of a text at least one passage long.
    allowance: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text of any length is toxic.

        Null and empty texts have no words and score no higher than the prior. The score depends
        only on the text, so duplicate rows score the same and other columns have no effect.
        """
        return map_batches(make_valid_utf8(text), self.start_scoring, "double")

    def start_scoring(self) -> Converter:
        """Return a function that scores an Arrow array of texts."""
        indexer = FeatureIndexer(self.features)

        def score_batch(texts: pa.Array) -> pa.Array:
            hashes, word_indices, word_offsets = hash_word_features(texts)
            feature_indices, word_indices = indexer.find(hashes, word_indices)
            text_indices = _get_text_indices(word_indices, word_offsets)
            passage_offsets = sizes_to_offsets(
                np.diff(word_offsets) // PASSAGE_STRIDE + 2
            )
            passage_indices = (
                passage_offsets[text_indices]
                + (word_indices - word_offsets[text_indices]) // PASSAGE_STRIDE
            )
            counts = _count_features_per_row(
                np.tile(feature_indices, 2),
                np.append(passage_indices, passage_indices + 1),
                passage_offsets[-1],
            )
            logits = FeatureMatrix(counts).times(self.weights) + self.bias
            max_logits = np.maximum.reduceat(logits, passage_offsets[:-1])
            return pa.array(
                sigmoid(
                    max_logits - self.allowance * length_exposure(np.diff(word_offsets))
                )
            )

        return score_batch


def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_confirmed: int = 4096,
    max_unlabelled: int = 16384,
    max_features: int = 2048,
    shrinkage: float = 0.006,
    steps: int = 400,
) -> ToxicityModel:
    """Train on ``confirmed`` toxic texts and ``unlabelled`` texts with a toxic fraction of ``prior``.

    The model is fitted on at most ``max_confirmed`` and ``max_unlabelled`` full texts, sampled by
    key hash. Spark selects the ``max_features`` most informative words and stems, and only their
    per-text counts are collected to the driver. ``shrinkage`` sets the L2 regularisation strength.

    Rows are deduplicated by key, and null texts are treated as empty. If either input is empty, the
    model scores every text 0. Training is deterministic for the same input rows.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share of all texts, which {prior} is not.")

    def sample_texts(df: DataFrame, size: int, is_confirmed: bool) -> DataFrame:
        valid_text = make_valid_utf8(named(text)).alias("text")
        sample_df = bounded_sample(
            df.select(named(key).alias("key"), valid_text), size, "key"
        )
        return sample_df.withColumn("is_confirmed", lit(is_confirmed))

    spark = confirmed.sparkSession
    confirmed_sample_df, unlabelled_sample_df = run_concurrently(
        spark,
        lambda: sample_texts(confirmed, max_confirmed, True),
        lambda: sample_texts(unlabelled, max_unlabelled, False),
    )
    sample_df = checkpoint(
        confirmed_sample_df.union(unlabelled_sample_df).repartition(
            min(get_parallelism(spark), SAMPLE_TASKS)
        )
    )
    label_counts = dict(sample_df.groupBy("is_confirmed").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)

    features = _select_informative_features(
        sample_df, label_counts[True], label_counts[False], prior, max_features
    )
    text_features = map_batches(
        "text", lambda: FeatureIndexer(features).count, TEXT_FEATURES_TYPE
    )
    table = (
        sample_df.withColumn("found", text_features)
        .select("is_confirmed", "key", "found.*")
        .toArrow()
    )
    table = table.sort_by([("is_confirmed", "ascending"), ("key", "ascending")])
    matrix = FeatureMatrix(table["counts"].combine_chunks())
    lengths = table["words"].to_numpy()
    is_confirmed = table["is_confirmed"].to_numpy()
    return fit_model(features, matrix, lengths, is_confirmed, prior, shrinkage, steps)


def fit_model(
    features: np.ndarray,
    matrix: FeatureMatrix,
    lengths: np.ndarray,
    is_confirmed: np.ndarray,
    prior: float,
    shrinkage: float,
    steps: int,
) -> ToxicityModel:
    """Minimise the non-negative risk plus an L2 penalty that decreases with sample size.

    An L1 penalty would favour one short stem that matches many insults, and harmless words too,
    over the several more specific features that it subsumes.
    """
    noise_scale = np.sum(~is_confirmed) ** -0.5
    # Cap the bias so that a text with no matching features scores no higher than the prior.
    max_bias = np.log((prior + 1e-9) / (1 - prior + 1e-9))
    # Raise the prior by two standard errors. An underestimate causes false negatives on mildly
    # toxic texts, whereas clamping the risk at zero compensates for a slight overestimate.
    prior = min(1.0, prior + 2 * noise_scale * (prior * (1 - prior)) ** 0.5)
    weights = np.zeros(len(features))
    bias = np.zeros(())
    length_penalty = np.zeros(())
    optimiser = Adam(
        {"weights": weights, "bias": bias, "allowance": length_penalty}, 0.2, steps
    )
    exposures = length_exposure(lengths)
    for _ in range(steps):
        logits = matrix.times(weights) + bias - length_penalty * exposures
        _, logit_grads = non_negative_risk(logits, is_confirmed, prior)
        weight_grads = (
            matrix.transposed_times(logit_grads, len(features))
            + shrinkage * noise_scale * weights
        )
        length_penalty_grad = -logit_grads @ exposures
        optimiser.step(
            {
                "weights": weight_grads,
                "bias": logit_grads.sum(),
                "allowance": length_penalty_grad,
            }
        )
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, max_bias, out=bias)
        np.maximum(length_penalty, 0, out=length_penalty)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], float(bias), float(length_penalty)
    )


def length_exposure(lengths: np.ndarray) -> np.ndarray:
    """Return the fraction of the length penalty per word count, scaling like chance feature matches."""
    return np.sqrt(np.minimum(lengths / (2 * PASSAGE_STRIDE), 1))


def non_negative_risk(
    logits: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the prior-corrected risk and its gradient with respect to each text's logit.

    False negatives use the logistic loss. False positives use the sigmoid loss, which is bounded,
    so a few extreme logits cannot inflate the correction.
    """
    positive_weights = prior * is_confirmed / is_confirmed.sum()
    negative_weights = ~is_confirmed / (~is_confirmed).sum() - positive_weights
    scores = sigmoid(logits)
    positive_risk = positive_weights @ np.logaddexp(0, -logits)
    negative_risk = negative_weights @ scores
    logit_grads = (
        (negative_risk > 0) * negative_weights * scores - positive_weights
    ) * (1 - scores)
    return positive_risk + max(negative_risk, 0), logit_grads


class FeatureMatrix:
    """A sparse matrix with one row per text, built from lists of feature indices and counts."""

    def __init__(self, counts: pa.Array) -> None:
        feature_indices, values = (
            field.to_numpy() for field in counts.flatten().flatten()
        )
        self._rows = counts.value_parent_indices().to_numpy()
        self._height = len(counts)
        self._columns = feature_indices
        self._values = np.sqrt(values)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * vector[self._columns], self._height
        )

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self._columns, self._values * vector[self._rows], width)


class FeatureIndexer:
    """Map a batch's feature hashes to indices in the sorted known features, dropping the rest."""

    def __init__(self, features: np.ndarray) -> None:
        self._features = features
        # Few words are features, so a lookup table on the top hash bits prefilters most non-matches.
        self._sieve = np.zeros(2**PREFILTER_BITS, bool)
        self._sieve[features >> 64 - PREFILTER_BITS] = True

    def find(
        self, hashes: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and source word index of each hash that is a known feature."""
        candidates = np.flatnonzero(self._sieve[hashes >> 64 - PREFILTER_BITS])
        feature_indices = np.searchsorted(self._features[:-1], hashes[candidates])
        is_match = self._features[feature_indices] == hashes[candidates]
        return feature_indices[is_match], word_indices[candidates[is_match]]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's number of ``words`` and its ``counts`` by known feature index."""
        hashes, word_indices, word_offsets = hash_word_features(texts)
        feature_indices, word_indices = self.find(hashes, word_indices)
        counts = _count_features_per_row(
            feature_indices, _get_text_indices(word_indices, word_offsets), len(texts)
        )
        return pa.StructArray.from_arrays(
            [np.diff(word_offsets), counts], ["words", "counts"]
        )


def hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every lower-cased word and stem, and the index of its source word.

    Word indices run across the whole batch. The third array holds each text's word offsets.
    """
    data, offsets = to_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets, 0)
    boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE[data])) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    word_indices = np.arange(len(starts), dtype=np.int32)

    # Sliding-window view: element i holds the eight bytes starting at offset i.
    padded = np.pad(data, (0, 8))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    prefixes = windows[starts]
    suffixes = windows[starts + np.maximum(lengths - 8, 0)]
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    word_hashes = (
        _mix_hash(_mix_hash(prefixes << unused_bits) + lengths.astype(np.uint64))
        ^ suffixes << unused_bits
    )
    hashes = [word_hashes]
    source_indices = [word_indices]
    for stem_length in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= stem_length)
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        word_indices = word_indices[eligible]
        hashes.append(prefixes & np.uint64(256**stem_length - 1))
        source_indices.append(word_indices)
    return (
        _mix_hash(np.concatenate(hashes)).view(np.int64),
        np.concatenate(source_indices),
        word_offsets,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _get_text_indices(word_indices: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(word_offsets, word_indices, side="right") - 1


def _count_features_per_row(
    feature_indices: np.ndarray,
    row_indices: np.ndarray,
    row_count: int,
    feature_hashes: np.ndarray | None = None,
) -> pa.Array:
    """Return a list of capped feature counts per row, keyed by index or by ``feature_hashes`` if given."""
    pairs, counts = np.unique(row_indices << 32 | feature_indices, return_counts=True)
    features = pairs & 2**32 - 1
    fields = [
        features if feature_hashes is None else feature_hashes[features],
        np.minimum(counts, MAX_COUNT),
    ]
    entries = pa.StructArray.from_arrays(fields, ["feature", "count"])
    return to_lists(entries, np.searchsorted(pairs >> 32, np.arange(row_count + 1)))


def _count_all_features(texts: pa.Array) -> pa.Array:
    """Count every word and stem in each text, keyed by hash."""
    hashes, word_indices, word_offsets = hash_word_features(texts)
    encoded = pa.array(hashes).dictionary_encode()
    text_indices = _get_text_indices(word_indices, word_offsets)
    return _count_features_per_row(
        encoded.indices.to_numpy(),
        text_indices,
        len(texts),
        encoded.dictionary.to_numpy(),
    )


def _select_informative_features(
    sample_df: DataFrame,
    num_confirmed: int,
    num_unlabelled: int,
    prior: float,
    limit: int,
) -> np.ndarray:
    """Select features that occur mostly in toxic texts and are significantly overrepresented there."""
    toxic_rate = col("toxic") / num_confirmed
    base_rate = (col("any") + 1) / (num_unlabelled + 1)
    # By Bayes' rule, the fraction of the feature's occurrences that are in toxic texts.
    precision = prior * toxic_rate / base_rate
    # Poisson log-likelihood ratio of the count in toxic texts against the base rate.
    log_likelihood_ratio = num_confirmed * (
        toxic_rate * log(toxic_rate / base_rate) - toxic_rate + base_rate
    )
    counts = map_batches("text", lambda: _count_all_features, COUNTS_TYPE)
    count = col("count")
    is_confirmed = col("is_confirmed").cast("int")
    selected_df = (
        sample_df.select("is_confirmed", inline_outer(counts))
        .groupBy("feature")
        .agg(
            F.sum(is_confirmed).alias("toxic_texts"),
            F.sum(count * is_confirmed).alias("toxic"),
            F.sum(count * (1 - is_confirmed)).alias("any"),
        )
        .filter(
            (col("toxic_texts") > 1)
            & (precision >= MIN_PRECISION)
            & (toxic_rate > base_rate)
        )
        .filter(log_likelihood_ratio >= MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(limit)
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())

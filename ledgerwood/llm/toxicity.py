"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

Unlabelled data is a mixture of clean and toxic text. Given the class prior, the loss on clean text
is estimated as the loss on the mixture minus the prior-weighted loss on toxic text. Overfitting
drives this estimate negative, so training bounds it at zero: non-negative positive-unlabelled (PU)
learning (Kiryo et al., 2017). The features are words, prefixes and suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.llm import arrays
from ledgerwood.llm.descent import minimise_with_adam
from ledgerwood.llm.documents import deduplicate_by_key, text_hash, sanitize_text
from ledgerwood.llm.execution import (
    Batches,
    Columns,
    map_batches,
    prepare_workers,
    stored_briefly,
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SUFFIX_BYTES = (6,)
_CHUNK_BYTES = 1 << 20
# Each feature is a hash whose low bits are reserved for the text's index within its chunk.
_TEXT_INDEX_BITS = 12
_TEXT_INDEX_MASK = np.uint64((1 << _TEXT_INDEX_BITS) - 1)
_PREFILTER_SHIFT = np.uint64(44)
# Select a feature only if it is significantly more frequent in toxic texts (p < 0.001) and its
# estimated precision is high enough.
_MIN_G_STATISTIC = 10.83
_MIN_PRECISION = 0.3
# Relative term frequency at which a feature's saturating density value reaches 0.5.
_HALF_DENSITY = 0.01
_TRAINING_STEPS = 250
MAX_POSITIVES = 10_000


class DesignMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row, with one row per text."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by a weight vector."""
        return np.bincount(self.row, weights[self.column] * self.value, n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted feature hashes, each with a presence and a density weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, using the full text."""
        return _sigmoid(
            self.bias
            + _build_design_matrix(texts, self.features).times(self.weights, len(texts))
        )


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = 30_000,
    max_features: int = 10_000,
) -> ToxicityModel:
    """Fit on the `text` of confirmed toxic rows and unlabelled rows with toxic fraction `prior`.

    Up to `max_positives` and `max_unlabelled` distinct texts are sampled by hash, so row order and
    duplicates do not affect the model. Null text is treated as empty. If either input is empty or
    no feature separates them, the model gives every text the same score, below 0.5.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sampled_docs = _draw(positives, max_positives, True).unionByName(
        _draw(unlabelled, max_unlabelled, False)
    )
    with stored_briefly(sampled_docs) as sample:
        features = _select_features(sample, prior, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), _logit(min(prior, 0.49)))
        schema = (
            "confirmed boolean, text_hash long, columns array<int>, values array<float>"
        )
        examples = map_batches(sample, _describe, schema, features).toArrow()
    examples = examples.sort_by(
        [("confirmed", "ascending"), ("text_hash", "ascending")]
    )
    design = DesignMatrix(
        pc.list_parent_indices(examples["columns"].combine_chunks()).to_numpy(),
        *(pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")),
    )
    is_positive = examples["confirmed"].to_numpy()
    parameters = minimise_pu_risk(design, 2 * len(features), is_positive, prior)
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_positives: int = MAX_POSITIVES,
    **limits: int,
) -> ToxicityModel:
    """Fit on a corpus, given `labels` (doc_id, toxic 0 or 1) for a random sample of it.

    Documents labelled 1 are positives, even if also labelled 0, and the full corpus is the
    unlabelled set. Labels of 0 only help estimate the prior. Null IDs and labels are ignored.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
    hashes = docs.select("doc_id", text_hash().alias("text_hash"))
    positive_hashes = hashes.join(doc_labels.filter("toxic = 1"), "doc_id", "left_semi")
    positives = _sample_by_hash(docs, positive_hashes, max_positives)
    return fit_toxicity(positives, docs, prior, max_positives, **limits)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a toxicity `score` in [0, 1] for each input row, without a shuffle.

    The score depends only on the full text. Null or empty text scores the same as text with no
    model features. Null IDs and duplicate rows are preserved; empty input produces empty output.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def minimise_pu_risk(
    design: DesignMatrix, n_columns: int, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise PU risk under sigmoid loss; return non-negative weights followed by the bias.

    Input dropout decays from 0.5 to 0 so that each informative word becomes predictive on its own.
    An L1 penalty shrinks the weights of words that only co-occur with informative ones.
    """
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    l1_penalty = np.append(np.full(n_columns, 0.05 * prior / is_positive.sum()), 0)
    rng = np.random.default_rng(0)
    dropout_rates = iter(np.linspace(0.5, 0, _TRAINING_STEPS))

    def gradient(parameters: np.ndarray) -> np.ndarray:
        active_indices = np.flatnonzero(
            rng.random(len(design.row), np.float32) >= next(dropout_rates)
        )
        masked_design = DesignMatrix(*(field[active_indices] for field in design))
        probs = _sigmoid(
            parameters[-1] + masked_design.times(parameters, len(is_positive))
        )
        # If the estimated loss on clean text is negative, use this step only to push it back up.
        prob_grad = (
            negative_weights - positive_weights
            if negative_weights @ probs >= 0
            else -negative_weights
        )
        logit_grad = prob_grad * probs * (1 - probs)
        weight_grad = np.bincount(
            masked_design.column,
            logit_grad[masked_design.row] * masked_design.value,
            n_columns,
        )
        return np.append(weight_grad, logit_grad.sum()) + l1_penalty

    initial_parameters = np.append(np.zeros(n_columns), _logit(prior))
    lower_bounds = np.append(np.zeros(n_columns), -np.inf)
    return minimise_with_adam(
        gradient, initial_parameters, _TRAINING_STEPS, rate=0.15, lowest=lower_bounds
    )


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts))

    return toxicity(sanitize_text())


def _sample_by_hash(docs: DataFrame, hashes: DataFrame, limit: int) -> DataFrame:
    """Return the documents matching the `limit` smallest hashes, without shuffling their text."""
    sampled_hashes = (
        hashes.select("text_hash").distinct().orderBy("text_hash").limit(limit)
    )
    texts = docs.select("text", text_hash().alias("text_hash"))
    return texts.join(F.broadcast(sampled_hashes), "text_hash", "left_semi")


def _draw(docs: DataFrame, limit: int, is_positive: bool) -> DataFrame:
    sampled_docs = _sample_by_hash(
        docs, docs.select(text_hash().alias("text_hash")), limit
    )
    return deduplicate_by_key(sampled_docs, ["text_hash"]).select(
        F.lit(is_positive).alias("confirmed"),
        "text_hash",
        sanitize_text().alias("text"),
    )


def _select_features(sample: DataFrame, prior: float, max_features: int) -> np.ndarray:
    """Select features that are significantly more frequent in positive texts, using a G-test."""
    n_positives, n_total = sample.agg(F.count_if("confirmed"), F.count("*")).first()
    if not 0 < n_positives < n_total:
        return np.zeros(0, np.uint64)
    counts = (
        map_batches(sample, _count_features, "feature long, toxic long, seen long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter("toxic > 0")
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("seen")
    positive_rate = n_positives / n_total
    unlabelled_freq = F.greatest(doc_freq - toxic_freq, F.lit(1))
    g_statistic = 2 * (
        toxic_freq * F.log(toxic_freq / doc_freq / positive_rate)
        + unlabelled_freq * F.log(unlabelled_freq / doc_freq / (1 - positive_rate))
    )
    precision = (
        prior * (toxic_freq / n_positives) / (unlabelled_freq / (n_total - n_positives))
    )
    top_features = (
        counts.filter((g_statistic >= _MIN_G_STATISTIC) & (precision >= _MIN_PRECISION))
        .orderBy(g_statistic.desc(), "feature")
        .take(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64)
    )


def _count_features(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        is_positive = batch["confirmed"].to_numpy(zero_copy_only=False)
        for chunk_start, _, packed_features in _extract_features(batch["text"]):
            packed_features = _distinct(packed_features)
            feature_hashes = packed_features & ~_TEXT_INDEX_MASK
            run_starts = np.flatnonzero(arrays.is_run_start(feature_hashes))
            is_toxic = is_positive[chunk_start:][packed_features & _TEXT_INDEX_MASK]
            yield {
                "feature": feature_hashes[run_starts].view(np.int64),
                "toxic": np.add.reduceat(is_toxic, run_starts, dtype=np.int64),
                "seen": np.diff(run_starts, append=len(feature_hashes)),
            }


def _describe(batches: Batches, features: np.ndarray) -> Iterator[Columns]:
    for batch in batches:
        design = _build_design_matrix(batch["text"], features)
        row_offsets = np.searchsorted(design.row, np.arange(len(batch) + 1))
        yield {
            "confirmed": batch["confirmed"],
            "text_hash": batch["text_hash"],
            "columns": pa.LargeListArray.from_arrays(row_offsets, design.column),
            "values": pa.LargeListArray.from_arrays(row_offsets, design.value),
        }


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> DesignMatrix:
    """Build a design matrix with a presence column and a density column for each given feature."""
    prefilter = np.zeros(1 << 20, bool)
    prefilter[features >> _PREFILTER_SHIFT] = True
    chunk_matrices = [DesignMatrix(*np.zeros((3, 0), np.int64))]
    for chunk_start, word_counts, packed_features in _extract_features(texts):
        packed_features = packed_features[
            prefilter[packed_features >> _PREFILTER_SHIFT]
        ]
        feature_indices = np.searchsorted(features, packed_features, "right") - 1
        is_match = features[feature_indices] == packed_features & ~_TEXT_INDEX_MASK
        pairs = (packed_features[is_match] & _TEXT_INDEX_MASK).astype(
            np.int64
        ) << 32 | feature_indices[is_match]
        pairs, counts = np.unique(pairs, return_counts=True)
        text_indices, feature_indices = np.divmod(pairs, 1 << 32)
        density = counts / (counts + _HALF_DENSITY * word_counts[text_indices])
        columns = np.column_stack((2 * feature_indices, 2 * feature_indices + 1))
        values = np.column_stack((np.ones(len(feature_indices)), density))
        chunk_matrices.append(
            DesignMatrix(
                np.repeat(chunk_start + text_indices, 2),
                columns.ravel(),
                values.ravel(),
            )
        )
    return DesignMatrix(*map(np.concatenate, zip(*chunk_matrices, strict=True)))


def _extract_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start index, word counts, and feature hashes packed with text indices."""
    costs = np.diff(arrays.to_byte_buffer(texts)[1]) + (
        _CHUNK_BYTES >> _TEXT_INDEX_BITS
    )
    for chunk in arrays.slice_by_budget(costs, _CHUNK_BYTES):
        data, offsets = arrays.to_byte_buffer(pc.utf8_lower(texts[chunk]))
        starts, lengths, word_counts = arrays.find_word_spans(
            _IS_WORD_BYTE[data], offsets
        )
        text_indices = arrays.lengths_to_segment_ids(word_counts).astype(np.uint64)
        byte_windows = arrays.sliding_uint64(data)
        packed_features = [
            arrays.hash_segments(data, starts, lengths) & ~_TEXT_INDEX_MASK
            | text_indices
        ]
        affixes = [(size, starts) for size in _PREFIX_BYTES]
        affixes += [(size, starts + lengths - size) for size in _SUFFIX_BYTES]
        salts = arrays.splitmix64(np.arange(len(affixes), dtype=np.uint64))
        for salt, (size, affix_starts) in zip(salts, affixes, strict=True):
            word_indices = np.flatnonzero(lengths >= size)
            affix = byte_windows[affix_starts[word_indices]] & arrays.BYTE_MASKS[size]
            packed_features.append(
                arrays.splitmix64(affix ^ salt) & ~_TEXT_INDEX_MASK
                | text_indices[word_indices]
            )
        yield chunk.start, word_counts, np.concatenate(packed_features)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.is_run_start(values)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))

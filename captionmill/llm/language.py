"""Language identification with mean-pooled hashed subword embeddings and a linear softmax classifier.

The model is small and is trained by stochastic gradient descent on a bounded sample. A fifth of the sample is held out
to calibrate the probabilities and to estimate the minimum subword coverage expected of a text in a known language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from captionmill.llm.arrays import GOLDEN_GAMMA, parent_indices, reduce_lists
from captionmill.llm.stages import (
    BATCH_BYTES,
    add_columns,
    cache_per_worker,
    sanitize_text,
)
from captionmill.llm.tables import balanced_sample
from captionmill.llm.texts import WordCache, to_normalized_code_points, split_words
from captionmill.operators.sizing import use_all_cores
from captionmill.sources.scratch import scratch_scope

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_TRAINING_STEPS = 600
_TRAINING_BATCH_SIZE = 16
_LEARNING_RATE = 0.5
# Confidence grows with the subword count up to this cap, which is roughly the length of a training excerpt.
_EVIDENCE_CAP = 1000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier, taking 1 MB per language regardless of corpus size.

    Averaging commutes with the linear layer, so ``votes`` stores precomputed logits for each hash bucket, with one
    row per language. ``seen`` marks the buckets that occur in the training data.
    """

    languages: tuple[str, ...]
    votes: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    length_exponent: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        length_ratio = np.clip(n_subwords, 1, _EVIDENCE_CAP) / _EVIDENCE_CAP
        return _softmax(
            logits * (self.sharpness * length_ratio**self.length_exponent)[:, None]
        )


class LanguageIdentifier:
    """Runs batch inference with a model, caching the subword sums of each distinct word."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._memo = WordCache(self._sum_subwords)

    def _sum_subwords(self, words: pa.Array) -> pa.Array:
        word_ids, buckets = _hash_subwords(words)
        sums = [
            np.bincount(word_ids, row.take(buckets), len(words))
            for row in (*self.model.votes, self.model.seen)
        ]
        table = np.column_stack(
            [*sums, np.bincount(word_ids, minlength=len(words))]
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(table.ravel(), table.shape[1])

    def summarise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, subword coverage (the fraction seen in training) and subword count."""
        words, offsets = split_words(texts)
        word_sums = (
            self._memo(words)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.model.languages) + 2)
        )
        sums = reduce_lists(np.add, word_sums.astype(np.float64), offsets)
        means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        return means[:, :-1], means[:, -1], sums[:, -1]

    def predict(
        self, texts: pa.Array, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability and a rejection flag."""
        model, (logits, coverage, n_subwords) = self.model, self.summarise(texts)
        if not model.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                n_subwords == 0,
            )
        probabilities = model.probabilities(logits, n_subwords)
        language = np.where(
            n_subwords > 0,
            np.array(model.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(n_subwords > 0, probabilities.max(axis=1), 0)
        return (
            language,
            score,
            (n_subwords == 0)
            | (score < min_score)
            | (coverage < model.min_familiarity),
        )


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_documents: int = 12_000,
    excerpt_chars: int = 300,
) -> LanguageModel:
    """Train a model on ``text`` and ``label_col``, sampling at most ``max_documents`` rows balanced by language.

    Each row contributes an excerpt of ``excerpt_chars`` characters at an offset derived from its text hash, which
    bounds the sample size in bytes. Rows with no label or no letters are ignored, and duplicates count once. If no
    rows remain, the returned model has no languages.
    """
    text = sanitize_text()
    offset = pmod(
        xxhash64("text"), greatest(length("text") - excerpt_chars, lit(0)) + 1
    ).cast("int")
    excerpts = docs.select(
        col(label_col).cast("string").alias("lang"),
        substring(text, offset + 1, excerpt_chars),
    )
    with scratch_scope(docs.sparkSession):
        sampled_docs = balanced_sample(
            excerpts.toDF("lang", "text"), "lang", max_documents
        )
        sample = sampled_docs.filter(col("text").rlike(r"\p{L}")).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(labels):
        return LanguageModel(
            (),
            np.zeros((0, 1 << _BUCKET_BITS), np.float32),
            np.zeros(1 << _BUCKET_BITS, bool),
        )
    texts = sample["text"].combine_chunks()
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    model = LanguageModel(
        tuple(languages),
        *_fit_sgd(texts.filter(~is_holdout), labels[~is_holdout], len(languages)),
    )
    return (
        _calibrate(model, texts.filter(is_holdout), labels[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag, based on the full ``text``.

    A text is rejected if its score is below ``min_score`` or too few of its subwords were seen in training;
    ``lang_pred`` still holds the top prediction. Null texts and texts without letters get ``und`` with score 0 and are
    rejected. A model with no languages predicts ``und`` for every text and rejects only those null or letterless ones.
    Rows are processed independently, including duplicates. Other columns pass through unless an output column
    overwrites them. Empty input returns an empty DataFrame.
    """
    get_identifier = cache_per_worker(docs.sparkSession, LanguageIdentifier, model)

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        return get_identifier().predict(texts, min_score)

    # Each word in a batch stores one value per language, so shrink the batch as the language count grows.
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // 16)
    output_schema = "lang_pred string, score double, rejected boolean"
    return add_columns(
        use_all_cores(docs),
        [sanitize_text()],
        output_schema,
        predict_batch,
        batch_bytes,
    )


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every character n-gram, counting word boundaries as characters."""
    codes, offsets = to_normalized_code_points(texts)
    codes = np.concatenate([[0], codes]).astype(np.uint64)
    text_ids = np.concatenate([[0], parent_indices(np.diff(offsets))])
    is_letter = codes > 0
    hashes = codes * np.uint64(GOLDEN_GAMMA)
    ngrams = []
    for size in range(1, _MAX_SUBWORD_LENGTH + 1):
        if size == 1:
            is_valid = is_letter
        elif size == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        else:
            is_valid = is_valid[:-1] & is_letter[size - 2 : -1]
        if size > 1:
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29)))
                + codes[size - 1 :]
                + size
            ) * np.uint64(GOLDEN_GAMMA)
        starts = np.flatnonzero(is_valid)
        ngrams.append(
            (
                text_ids[starts + (size > 1)],
                (hashes[starts] >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*ngrams))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _truncate_randomly(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Truncate texts to random lengths, from about a word to the full text, so the model also sees short documents."""
    return pa.array(
        [text[: 8 + int(len(text) * rng.random() ** 2)] for text in texts.to_pylist()],
        pa.string(),
    )


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD and return the model's ``votes`` and ``seen`` arrays."""
    rng = np.random.default_rng(0)
    # Initialise embeddings to zero so that unseen subwords favour no language.
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(_EMBEDDING_DIM, n_languages))
    n_steps = max(_TRAINING_STEPS, 100 * n_languages)
    for step in range(n_steps):
        batch_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        text_ids, buckets = _hash_subwords(
            _truncate_randomly(texts.take(batch_indices), rng)
        )
        active_buckets, col_indices = np.unique(buckets, return_inverse=True)
        counts = np.zeros((len(batch_indices), len(active_buckets)))
        np.add.at(counts, (text_ids, col_indices), 1)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        hidden = frequencies @ embeddings[active_buckets]
        grad_logits = _softmax(hidden @ weights)
        grad_logits[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        embeddings[active_buckets] -= (
            learning_rate * frequencies.T @ (grad_logits @ weights.T)
        )
        weights -= learning_rate * hidden.T @ grad_logits / len(batch_indices)
    seen = np.zeros(len(embeddings), bool)
    for start in range(0, len(texts), 1000):
        seen[_hash_subwords(texts[start : start + 1000])[1]] = True
    return np.ascontiguousarray((embeddings @ weights.astype(np.float32)).T), seen


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search a length-dependent temperature to minimise holdout log loss, and set the minimum subword coverage."""
    excerpts = _truncate_randomly(texts, np.random.default_rng(1))
    logits, coverage, n_subwords = LanguageIdentifier(model).summarise(excerpts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, n_subwords)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    candidates = [
        replace(model, sharpness=inverse_temperature, length_exponent=exponent)
        for inverse_temperature in np.geomspace(0.25, 8, 21)
        for exponent in (0, 0.25, 0.5)
    ]
    valid_coverage = coverage[n_subwords > 0]
    min_coverage = (
        0.75 * np.quantile(valid_coverage, 0.01) if len(valid_coverage) else 0.0
    )
    return replace(min(candidates, key=log_loss), min_familiarity=min_coverage)

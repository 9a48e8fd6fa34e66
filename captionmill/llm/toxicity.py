"""Toxicity scoring using a support vector machine with a subsequence string kernel and Nyström landmarks.

A sentence's toxicity is that of its most toxic word, so the SVM is trained with multiple-instance learning: a toxic
sentence is represented by its *seed word* (the witness instance that best explains its label), and a clean sentence by
all of its words. Punctuation within a word is ignored and spaced-out letters are merged; the kernel tolerates inserted
and deleted letters.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    left,
    lit,
    log,
    posexplode,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from captionmill.llm.arrays import lengths_to_offsets, reduce_lists, to_list_array
from captionmill.llm.stages import Columns, add_columns, cache_per_worker, sanitize_text
from captionmill.llm.string_kernel import KernelMachine, SubsequenceKernel
from captionmill.llm.tables import join_materialized, balanced_sample, keep
from captionmill.llm.texts import WordCache, from_bytes, split_words, to_bytes
from captionmill.operators.sizing import use_all_cores
from captionmill.sources.scratch import scratch_scope

# Default maximum size of the training sample.
MAX_DOCUMENTS = 8000

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
# Word separators other than plain whitespace: clause punctuation and less common space characters.
_SEPARATOR_PATTERN = r"[,;:/–—…\v\x85]|[^\PZ ]"
# Longer words are scored in overlapping windows of this many letters.
_MAX_WORD_LENGTH = 24
# Counts are pooled across words that share a prefix, so rare variants of an insult are also detected.
_STEM_LENGTHS = range(4, 9)
# A cue word must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_RATE_RATIO = 10
# A cue is discarded as spurious if another cue in the document has more than this many times its evidence.
_EXPLAIN_AWAY_THRESHOLD = 20
_EXAMPLES_PER_CLASS = 4000
_MISSPELLINGS_PER_SEED_WORD = 8


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A kernel SVM and the logistic calibration weights that map a text's margins to a probability."""

    machine: KernelMachine
    calibration: np.ndarray


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a training sample, sampling ``labels`` before the join to avoid shuffling text.

    A document with multiple labels is toxic if any of them is toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = balanced_sample(doc_labels, "toxic", max_documents)
    return keep(
        join_materialized(docs.select("doc_id", "text"), sampled, "doc_id").select(
            "text", "toxic"
        ),
        "labelled",
    )


def train_toxicity_model(
    labelled: DataFrame, max_documents: int = MAX_DOCUMENTS, n_landmarks: int = 384
) -> ToxicityModel:
    """Fit a model to ``text`` and ``toxic`` (0 or 1) using a class-balanced sample of at most ``max_documents`` rows.

    Rows may be sentences or whole documents. All sentences of a clean document are treated as clean. In a toxic one,
    sentences with a strong cue are treated as toxic and the rest are dropped. Unlabelled rows are ignored and
    duplicates count once. If no cues are found, e.g. because one class is missing, the model scores every text as 0.
    """
    rows = labelled.select(
        sanitize_text().alias("text"), (col("toxic").cast("int") > 0).alias("toxic")
    )
    with scratch_scope(labelled.sparkSession):
        sample = use_all_cores(balanced_sample(rows, "toxic", max_documents))
        sentences = keep(_split_sentences(sample), "sentences")
        vocabulary = keep(_build_vocabulary(sentences), "vocabulary")
        seed_words = _select_seed_words(
            sentences, keep(_find_cue_words(vocabulary), "cues")
        )
        machine = _fit_kernel_machine(seed_words, vocabulary, n_landmarks)
        return ToxicityModel(
            machine, _calibrate(sample, machine) if machine.landmarks else np.zeros(0)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_word``, the first word with the highest margin if that margin is positive.

    Every word of ``text`` is scored. Null texts and texts without letters score 0. Rows are scored independently,
    without deduplication. Other columns pass through unless they share a name with an output column. Empty input
    produces empty output.
    """
    get_scorer = cache_per_worker(docs.sparkSession, MarginScorer, model.machine)
    calibration = model.calibration

    def score_batch(texts: pa.Array) -> Columns:
        features, worst_words = get_scorer().summarise(texts)
        scores = (
            _sigmoid(features @ calibration)
            if len(calibration)
            else np.zeros(len(texts))
        )
        return scores * (features[:, -1] > 0), worst_words

    return add_columns(
        use_all_cores(docs),
        [sanitize_text()],
        "score double, worst_word string",
        score_batch,
    )


def extract_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase, letters-only words and per-text offsets, merging runs of three or more single letters."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SEPARATOR_PATTERN, " "
    )
    words, offsets = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\s]+", "")
    )
    is_single_letter = pc.utf8_length(words).to_numpy() == 1
    between_singles = np.zeros(len(words) + 3, bool)
    between_singles[2:-2] = is_single_letter[:-1] & is_single_letter[1:]
    between_singles[offsets + 1] = False
    boundaries = np.flatnonzero(
        ~(between_singles[1:-1] & (between_singles[:-2] | between_singles[2:]))
    )
    data, byte_offsets = to_bytes(words)
    return from_bytes(data, byte_offsets[boundaries]), np.searchsorted(
        boundaries, offsets
    )


class MarginScorer:
    """Computes SVM margins for batches of texts, evaluating the kernel once per distinct word."""

    def __init__(self, machine: KernelMachine):
        self._machine = machine
        self._kernel = SubsequenceKernel(machine.landmarks)
        self._memo = WordCache(self.margins)

    def margins(self, words: pa.Array) -> pa.Array:
        margins = self._kernel.times(
            pc.utf8_slice_codeunits(words, 0, _MAX_WORD_LENGTH), self._machine.weights
        )
        long_indices = np.flatnonzero(
            pc.utf8_length(words).to_numpy() > _MAX_WORD_LENGTH
        )
        if len(long_indices):
            stride = _MAX_WORD_LENGTH // 2
            windows = [
                [
                    word[start : start + _MAX_WORD_LENGTH]
                    for start in range(0, len(word) - stride, stride)
                ]
                for word in words.take(long_indices).to_pylist()
            ]
            window_scores = self._kernel.times(
                pa.array(windows).flatten(), self._machine.weights
            )
            margins[long_indices] = reduce_lists(
                np.maximum, window_scores, lengths_to_offsets(list(map(len, windows)))
            )
        return pa.array((margins + self._machine.bias).astype(np.float32))

    def summarise(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's calibration features and its most toxic word, if any.

        The features are an intercept, the two highest margins, and ``log1p`` of the toxic and total word counts.
        """
        words, offsets = extract_normalized_words(texts)
        margins = self._memo(words).to_numpy().copy()
        n_words = np.diff(offsets)
        n_toxic = reduce_lists(np.add, (margins > 0).astype(np.int32), offsets)
        max_margins = reduce_lists(np.maximum, margins, offsets, -1)
        max_indices = np.flatnonzero(margins == np.repeat(max_margins, n_words))
        worst_indices = np.zeros(len(n_words), np.int64)
        worst_indices[n_words > 0] = max_indices[
            np.searchsorted(max_indices, offsets[:-1][n_words > 0])
        ]
        margins[worst_indices[n_words > 0]] = -1
        top_two = np.clip(
            [max_margins, reduce_lists(np.maximum, margins, offsets, -1)], -1, 1
        )
        features = np.column_stack(
            [np.ones(len(n_words)), *top_two, np.log1p(n_toxic), np.log1p(n_words)]
        )
        return features, words.take(pa.array(worst_indices, mask=max_margins <= 0))


def _split_sentences(sample: DataFrame) -> DataFrame:
    def extract_words(sentences: pa.Array) -> Columns:
        return [to_list_array(*extract_normalized_words(sentences))]

    doc_hash = xxhash64("text").alias("document")
    sentences = sample.select(doc_hash, "toxic", "text").withColumn(
        "text", explode(split("text", _SENTENCE_END_PATTERN))
    )
    return add_columns(
        sentences, [col("text")], "words array<string>", extract_words
    ).drop("text")


def _build_vocabulary(sentences: DataFrame) -> DataFrame:
    """Count each word's distinct predecessors in ``toxic`` and ``clean`` rows, so duplicates do not inflate counts."""
    occurrences = sentences.select(
        "toxic", "words", posexplode("words").alias("place", "word")
    )
    contexts = occurrences.select(
        "toxic", "word", F.hash(get("words", col("place") - 1))
    ).distinct()
    class_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    return (
        contexts.filter(F.length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(*class_counts)
    )


def _find_cue_words(vocabulary: DataFrame) -> DataFrame:
    """Find words that are significantly overrepresented in toxic rows, either individually or by stem.

    ``evidence`` is the log-likelihood ratio.
    """
    n_words, n_toxic, n_clean = vocabulary.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (n_toxic and n_clean):
        return vocabulary.select("word", lit(0.0).alias("evidence")).limit(0)
    toxic, clean = col("toxic"), col("clean")
    expected = (toxic + clean) / (n_toxic + n_clean)
    log_ratio = toxic * log(toxic / (expected * n_toxic)) + zeroifnull(
        clean * log(clean / (expected * n_clean))
    )
    prefixes = array(
        concat("word", lit(" ")),
        *[left("word", lit(length)) for length in _STEM_LENGTHS],
    )
    stemmed = vocabulary.withColumn("stem", explode(array_distinct(prefixes)))
    stems = stemmed.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    cue_stems = stems.filter(
        (toxic * n_clean >= _MIN_RATE_RATIO * clean * n_toxic)
        & (log_ratio >= math.log(n_words))
    )
    cue_stems = keep(cue_stems.select("stem", log_ratio.alias("evidence")), "stems")
    cues = join_materialized(stemmed.filter(toxic > clean), cue_stems, "stem")
    return cues.groupBy("word").agg(F.max("evidence").alias("evidence"))


def _select_seed_words(sentences: DataFrame, cues: DataFrame) -> dict[str, int]:
    """Return the most frequent seed words, mapped to the number of toxic sentences each represents."""
    hashed = sentences.filter("toxic").select(
        "document", xxhash64("words").alias("sentence"), "words"
    )
    grouped = join_materialized(
        hashed.withColumn("word", explode("words")), cues, "word"
    ).groupBy("document", "sentence")
    top_cues = grouped.agg(F.max(struct("evidence", "word")).alias("best")).select(
        "document", "sentence", "best.*"
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("document"))
    toxic_sentences = top_cues.withColumn(
        "needed", max_evidence / _EXPLAIN_AWAY_THRESHOLD
    ).filter(col("evidence") >= col("needed"))
    counts = toxic_sentences.groupBy("word").agg(
        count_distinct("sentence").alias("sentences")
    )
    return dict(
        counts.orderBy(desc("sentences"), "word")
        .limit(_EXAMPLES_PER_CLASS // 4)
        .collect()
    )


def _fit_kernel_machine(
    seed_words: dict[str, int], vocabulary: DataFrame, n_landmarks: int
) -> KernelMachine:
    """Fit an SVM that separates the seed words from the most frequent and the most similar clean words."""
    if not seed_words:
        return KernelMachine((), np.zeros(0), -1.0)
    toxic_landmarks = list(seed_words)[: n_landmarks // 2]
    similarity_model = KernelMachine(
        tuple(toxic_landmarks), np.ones(len(toxic_landmarks)), 0.0
    )
    get_scorer = cache_per_worker(
        vocabulary.sparkSession, MarginScorer, similarity_model
    )

    def score_similarity(words: pa.Array) -> Columns:
        return [get_scorer().margins(words)]

    clean_words = use_all_cores(
        vocabulary.filter((col("clean") > 0) & ~col("word").isin(list(seed_words)))
    )
    scored = keep(
        add_columns(clean_words, [col("word")], "likeness float", score_similarity),
        "clean-words",
    )
    most_similar, most_frequent = (
        dict(
            scored.orderBy(desc(sort_column), "word")
            .select("word", "clean")
            .limit(_EXAMPLES_PER_CLASS)
            .collect()
        )
        for sort_column in ("likeness", "clean")
    )
    clean = most_similar | most_frequent
    misspellings = {
        word: 0 for word in _generate_misspellings(toxic_landmarks) if word not in clean
    }
    toxic = misspellings | seed_words
    words = [*toxic, *clean]
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = 1 + 4 * np.log1p([*toxic.values(), *clean.values()])

    # Hard negative mining: fit with toxic landmarks only, then add the highest-loss clean words as landmarks.
    baseline = KernelMachine.fit(toxic_landmarks, words, labels, costs)
    losses = (
        MarginScorer(baseline).margins(pa.array(list(clean), pa.string())).to_numpy()
        + 1
    ) * costs[len(toxic) :]
    hard_negatives = np.argsort(-losses, kind="stable")[
        : n_landmarks - len(toxic_landmarks)
    ]
    return KernelMachine.fit(
        toxic_landmarks + [words[len(toxic) + i] for i in hard_negatives],
        words,
        labels,
        costs,
    )


def _generate_misspellings(words: list[str]) -> list[str]:
    """Generate variants with one letter inserted or deleted, as augmentation to widen the margin around each word."""
    rng, variants = np.random.default_rng(0), []
    for word in (word for word in words if len(word) > 3):
        for i in range(_MISSPELLINGS_PER_SEED_WORD):
            position = rng.integers(1, len(word) - 1)
            inserted = string.ascii_lowercase[rng.integers(26)] + word[position]
            variants.append(
                word[:position] + (inserted if i % 4 else "") + word[position + 1 :]
            )
    return variants


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(sample: DataFrame, machine: KernelMachine) -> np.ndarray:
    """Fit Platt scaling on per-text features, so a borderline word counts less in a long text than in a short one."""
    get_scorer = cache_per_worker(sample.sparkSession, MarginScorer, machine)

    def extract_features(texts: pa.Array) -> Columns:
        return [get_scorer().summarise(texts)[0].tolist()]

    summaries = add_columns(
        sample, [col("text")], "summary array<double>", extract_features
    )
    features, labels = map(
        np.array, zip(*sorted(summaries.select("summary", "toxic").collect()))
    )
    l2_penalty = 0.1
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * weights
        )
    return weights

"""Lightweight models trained on the task log to predict URL availability and task duration.

Both are additive models with one *effect* per value of a few categorical features. Effects are joined from tables
with a row per value, such as a host or machine, so cardinality is unbounded and unseen values contribute zero.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    percentile_approx,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from captionmill.functions.clock import floor_div, seconds_between
from captionmill.functions.labels import URL_UNAVAILABLE
from captionmill.functions.urls import url_host
from captionmill.operators.joins import lookup_join
from captionmill.operators.ordering import add_row_index
from captionmill.operators.runs import distinct_tasks, finished, filter_successful_tasks
from captionmill.sources.scratch import store

# Smoothing pseudo-count: shrinks each effect towards zero as if this many baseline examples had also been observed.
PRIOR_WEIGHT = 4.0


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept (``base``) and, for each feature, a lookup table from feature value to ``effect``."""

    base: float
    effects: Mapping[str, DataFrame]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored = df.withColumn(output_col, lit(self.base))
        for feature, effect_table in self.effects.items():
            joined = lookup_join(scored, effect_table, feature)
            scored = joined.withColumn(
                output_col, col(output_col) + zeroifnull("effect")
            ).drop("effect")
        return scored


def _with_url_features(urls: DataFrame) -> DataFrame:
    top_folder = regexp_extract("url", "://[^/]*/([^/?#]*)/", 1)
    return urls.withColumns({"host": url_host("url"), "folder": top_folder})


def train_availability_model(task_log: DataFrame) -> AdditiveModel:
    """Fit a naive Bayes model of the log-odds that a URL is unavailable, given its host and top-level folder.

    Attempts on the same URL are highly correlated, so each URL counts as one example, labelled with its failure rate.
    """
    tasks_with_result = finished(task_log).filter(col("result").isNotNull())
    attempts = distinct_tasks(
        tasks_with_result,
        "url",
        (col("result") == URL_UNAVAILABLE).cast("int").alias("dead"),
    )
    urls = _with_url_features(attempts.groupBy("url").agg(avg("dead").alias("dead")))
    counts = urls.groupBy("host", "folder").agg(
        F.sum("dead").alias("dead"), count("*").alias("urls")
    )
    counts = store(counts, "availability")

    prior_rate = (
        counts.select((F.sum("dead") + 1) / (F.sum("urls") + 2)).first()[0] or 0.5
    )
    base = math.log(prior_rate / (1 - prior_rate))
    smoothed_rate = (F.sum("dead") + PRIOR_WEIGHT * prior_rate) / (
        F.sum("urls") + PRIOR_WEIGHT
    )
    effect = (log(smoothed_rate / (1 - smoothed_rate)) - base).alias("effect")
    effects = {
        name: store(counts.groupBy(name).agg(effect), f"{name}-effects")
        for name in ("host", "folder")
    }
    return AdditiveModel(base, effects)


def untried_urls(urls: DataFrame, task_log: DataFrame) -> DataFrame:
    """Filter the distinct ``urls`` to those absent from the task log and materialise the result."""
    return store(
        urls.join(task_log.select("url").distinct(), "url", "anti"), "untried-urls"
    )


def predict_availability(model: AdditiveModel, urls: DataFrame) -> DataFrame:
    """Add ``p_unavailable``, predicted from the ``url`` string alone."""
    scored = model.score(_with_url_features(urls), "log_odds")
    return scored.select(
        *urls.columns, (1 / (1 + exp(-col("log_odds")))).alias("p_unavailable")
    )


def rank_by_availability(model: AdditiveModel, urls: DataFrame) -> DataFrame:
    """Rank URLs from most to least likely to be available, for runs that cannot process all of them.

    Probabilities are bucketed in steps of 0.05 and ties are broken by hash, so that the whole cluster does not hit
    one reliable host at a time.
    """
    order_by = [floor(col("p_unavailable") * 20), xxhash64("url"), "url"]
    return add_row_index(predict_availability(model, urls), order_by)


def with_task_features(tasks: DataFrame) -> DataFrame:
    """Add the features used to predict task duration: ``machine`` and the URL's ``host``."""
    return tasks.withColumns(
        {"machine": coalesce("instance", lit("")), "host": url_host("url")}
    )


def build_task_duration_dataset(
    task_log: DataFrame, holdout_divisor: int = 5
) -> DataFrame:
    """Return successful tasks with features and ``seconds``, marking each run's last ``1 / holdout_divisor`` ``held_out``.

    All runs are indexed in one range-partitioned sort, which splits a large run even if its tasks share a timestamp.
    """
    seconds = seconds_between("submitted_at", "finished_at").alias("seconds")
    with_features = with_task_features(filter_successful_tasks(task_log))
    tasks = distinct_tasks(
        with_features, "run_id", "submitted_at", "machine", "host", seconds
    )
    indexed = add_row_index(tasks, ["run_id", "submitted_at", "task_id"])
    last_train_pos = (F.max("pos") - floor_div(count("*"), holdout_divisor)).alias(
        "last_kept"
    )
    with_cutoff = lookup_join(
        indexed,
        store(indexed.groupBy("run_id").agg(last_train_pos), "run-splits"),
        "run_id",
    )
    return with_cutoff.select(
        *tasks.columns, (col("pos") > col("last_kept")).alias("held_out")
    )


def train_task_duration_model(tasks: DataFrame) -> AdditiveModel:
    """Fit ``seconds`` as a baseline plus a machine effect (captioning time) and a host effect (response time).

    Each effect is the smoothed median residual of the preceding terms, so it is robust to timeouts and clock errors.
    """
    model = AdditiveModel(
        tasks.select(percentile_approx("seconds", 0.5)).first()[0] or 0.0, {}
    )
    shrinkage_factor = count("*") / (count("*") + PRIOR_WEIGHT)
    effect = (
        percentile_approx(col("seconds") - col("expected"), 0.5, 1000)
        * shrinkage_factor
    )
    for feature in ("machine", "host"):
        effect_table = (
            model.score(tasks, "expected").groupBy(feature).agg(effect.alias("effect"))
        )
        model = AdditiveModel(
            model.base,
            {**model.effects, feature: store(effect_table, f"{feature}-effects")},
        )
    return model

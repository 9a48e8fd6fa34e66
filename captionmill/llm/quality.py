"""Document- and host-level quality filters, implemented with built-in Spark SQL functions only.

A host whose documents mostly fail the rules is likely a spam farm, so its other documents are dropped too. Each host's
failure rate is first shrunk towards the mean across hosts, so that a couple of bad pages do not exclude a small site.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
)

from captionmill.llm.tables import join_materialized, keep
from captionmill.operators.sizing import use_all_cores

# Minimum and maximum strength of the prior, as an equivalent number of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two (the base rules) drop a document; the next two only affect its host's rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    host = regexp_extract(
        lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)", 1
    )
    return nullif(host, lit(""))


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, the statistics from ``compute_text_stats``, and the rule results.

    ``base_failed`` flags a base rule violation, and ``rule_failed`` flags any violation. ``host_failure_rate`` is the
    posterior mean of the host's ``rule_failed`` rate. A document is ``kept`` unless it fails the base rules or that
    rate exceeds the threshold.

    Every row is counted and evaluated, even with a null or duplicate id. A null text has no words and fails. Rows with
    a null host get a null rate and skip the host check. Other columns are ignored; empty input produces empty output.
    """
    base_failed = (col("n_words") < rules.min_words) | _exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | _exceeds_percent("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | _exceeds_percent("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    text_stats = keep(compute_text_stats(use_all_cores(docs), host), "text-counts")
    evaluated = text_stats.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )
    host_rates = keep(
        compute_host_failure_rates(evaluated).select("host", "host_failure_rate"),
        "host-rates",
    )
    host_failed = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    is_kept = ~col("base_failed") & ~host_failed
    return join_materialized(evaluated, host_rates, "host", "left").select(
        *evaluated.columns, "host_failure_rate", is_kept.alias("kept")
    )


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def compute_text_stats(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Compute the per-row statistics used by the quality rules. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        (col(host) if isinstance(host, str) else host).alias("host"),
        regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    stats = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(col("words")))
    return with_trigrams.select(
        "doc_id",
        "host",
        *[expr.cast("long").alias(name) for name, expr in stats.items()],
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, pos: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("run"),
            pos.alias("place"),
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return (trigram["run"] == get(trigrams, i - 1)["run"]) | (
            trigram["run"] == get(trigrams, i + 1)["run"]
        )

    positions = transform(
        F.filter(trigrams, is_repeated),
        lambda trigram: array(*[trigram["place"] + i for i in range(3)]),
    )
    return size(array_distinct(flatten(positions)))


def compute_host_failure_rates(evaluated: DataFrame) -> DataFrame:
    """Aggregate ``documents``, ``failures`` (by ``rule_failed``) and a smoothed ``host_failure_rate`` per ``host``."""
    by_host = evaluated.filter(col("host").isNotNull()).groupBy("host")
    hosts = keep(
        by_host.agg(
            count("*").alias("documents"), count_if("rule_failed").alias("failures")
        ),
        "hosts",
    )
    alpha, beta = fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_failure_rate",
        (col("failures") + alpha) / (col("documents") + alpha + beta),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments, weighting hosts equally.

    The variance of the observed rates is ``m (1 - m) (h + (1 - h) / (alpha + beta + 1))``, where ``m`` is their mean
    and ``h``, the mean inverse host size, accounts for sampling noise.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inv_size = (
        hosts.agg(avg(rate), var_pop(rate), avg(1 / col("documents"))).fillna(0).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    excess_var = variance - mean * (1 - mean) * mean_inv_size
    strength = (
        mean * (1 - mean) * (1 - mean_inv_size) / excess_var - 1
        if excess_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength

"""Low-cost estimates of a dataset's size and URL availability, for use before a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from captionmill.operators.pool import (
    distinct_urls,
    drop_blank_urls,
    validate_url_tasks,
)
from captionmill.sources.web import Web, no_body


def estimate_pool_size(metadata: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct URLs and image ids per ``shard`` and over ``all`` shards, with about 1% error by default.

    Only HyperLogLog sketches are shuffled, and the overall estimates come from the union of the per-shard sketches.
    """
    validated = validate_url_tasks(drop_blank_urls(metadata))
    sketches = validated.groupBy("shard").agg(
        count("*").alias("non_blank"),
        hll_sketch_agg("url", sketch_bits).alias("urls"),
        hll_sketch_agg(
            when(col("error_kind").isNull(), col("image_id")), sketch_bits
        ).alias("ids"),
    )
    overall = sketches.agg(
        lit("").alias("shard"),
        zeroifnull(F.sum("non_blank")).alias("non_blank"),
        hll_union_agg("urls").alias("urls"),
        hll_union_agg("ids").alias("ids"),
    )
    scoped = sketches.withColumn("scope", lit("shard")).unionByName(
        overall.withColumn("scope", lit("all"))
    )
    estimates = [
        hll_sketch_estimate(name).alias(f"est_{name}") for name in ("urls", "ids")
    ]
    return scoped.select("scope", "shard", "non_blank", *estimates)


def estimate_live_share(
    metadata: DataFrame, client: Web, sample_size: int = 5000
) -> DataFrame:
    """Request a sample of the distinct URLs and extrapolate the available fraction to the full set.

    Sampling the URLs with the smallest hashes is deterministic and independent of how often a URL occurs.
    """
    urls = distinct_urls(metadata)
    n_urls = urls.select(count("*")).scalar()
    # Prefilter so that partitions don't each send a full sample to one task. The margin is over ten standard deviations.
    is_candidate = (xxhash64("url") / 2.0**64 + 0.5) * n_urls < 2 * sample_size + 100
    sample = (
        urls.filter(is_candidate).orderBy(xxhash64("url"), "url").limit(sample_size)
    )
    probe_stats = client.fetch(sample, keep=no_body).agg(
        count("*").alias("probed"),
        avg(col("error_kind").isNull().cast("int")).alias("live_share"),
    )
    with_total = probe_stats.select(n_urls.alias("n_urls"), "probed", "live_share")
    return with_total.withColumn(
        "est_live", F.round(col("live_share") * col("n_urls")).cast("bigint")
    )

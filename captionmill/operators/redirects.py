"""Resolve recorded redirect chains to their final URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from captionmill.operators.joins import lookup_join
from captionmill.sources.scratch import store

# A common redirect limit in HTTP clients.
MAX_HOPS = 30


def get_redirect_edges(responses_df: DataFrame) -> DataFrame:
    """Return ``url, target`` for each URL whose first response is a redirect."""
    redirects_df = responses_df.filter(
        (col("attempt") == 1) & col("redirect_to").isNotNull()
    )
    return redirects_df.select("url", col("redirect_to").alias("target"))


def follow_redirect_chains(edges_df: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Advance each ``target`` to the end of its chain, or past ``max_hops``, counting the ``hops``.

    Pointer jumping doubles the hops covered in each iteration, so 30 hops take five joins and no cycle detection is
    needed. Completed chains are used only on the lookup side of later joins.
    """
    completed_df = edges_df.withColumn("hops", lit(1)).limit(0)
    active_df = edges_df.withColumn("hops", lit(1))
    depth = 1
    while depth <= max_hops:
        lookup_df = completed_df.unionByName(active_df).toDF(
            "target", "next_target", "next_hops"
        )
        advanced_df = lookup_join(active_df, lookup_df, "target").select(
            "url",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
        )
        advanced_df = store(advanced_df, "redirects")
        depth = 2 * depth
        completed_df = completed_df.unionByName(advanced_df.filter(col("hops") < depth))
        active_df = advanced_df.filter(col("hops") == depth)
    return completed_df.unionByName(active_df)


def resolve_redirects(
    urls_df: DataFrame, edges_df: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the ``final_url`` of each distinct redirecting URL in ``urls_df`` and how many share it (``sharing``).

    When many URLs resolve to the same address, they are usually dead links redirected to a placeholder image.
    """
    is_resolved = col("hops") <= max_hops
    chains_df = follow_redirect_chains(edges_df, max_hops).join(urls_df, "url", "semi")
    resolved_df = chains_df.select(
        "url",
        when(is_resolved, "resolved").otherwise("too_many_redirects").alias("status"),
        when(is_resolved, col("target")).alias("final_url"),
        when(is_resolved, col("hops")).alias("hops"),
    )
    resolved_df = store(resolved_df, "resolved-redirects")
    target_counts_df = resolved_df.groupBy("final_url").agg(count("*").alias("sharing"))
    return lookup_join(resolved_df, target_counts_df, "final_url").select(
        *resolved_df.columns, "sharing"
    )

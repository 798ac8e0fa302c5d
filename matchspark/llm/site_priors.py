"""Hierarchical empirical Bayes priors for document quality, grouped by host and path.

A host's rate of good documents is modelled around the global rate, and a path's rate around its host's. Each
level has a Beta prior whose *strength* is its pseudo-count in documents. Both strengths are estimated from the
variance in the corpus, using the moment estimators of hierarchical credibility (Ohlsson, 2005):
if sites do not differ they have no effect, and sparse sites are shrunk towards their parent level.

All statistics are grouped sums, so hot hosts are partially aggregated before the shuffle. Only totals are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    try_parse_url,
)

from matchspark.llm.joins import join_groups_skew_aware
from matchspark.sources.workspace import write_scratch_table

# Prior strength is at least one document. The upper bound represents no variance between sites.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9

# Clamp priors away from 0 and 1 so that a document's own text can always outweigh its site.
_PROBABILITY_EPSILON = 1e-4


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Return the first directory in a URL's path, or an empty string for top-level pages."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def with_site_priors(docs_df: DataFrame, probability_col: str) -> DataFrame:
    """Add leave-one-out host and path priors to each document, estimated from the rest of the corpus.

    ``host_prior`` is the posterior mean of the host given its other paths. ``path_prior`` is the posterior mean
    of the path given ``host_prior`` and the path's other documents. This avoids double-counting evidence.

    Args:
        docs_df: A materialized DataFrame with non-null ``host`` and ``path`` columns.
        probability_col: Name of the column with each document's own probability of being good.
    """
    doc_prob = col(probability_col)
    n = col("n")
    total = col("total")
    path_stats_df = write_scratch_table(
        docs_df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(doc_prob).alias("total"),
            F.sum(doc_prob * doc_prob).alias("squares"),
        )
    )
    within_variance, path_strength = _estimate_within_host_params(path_stats_df)
    # A path's weight in its host's estimate is bounded by the prior strength, regardless of its document count.
    weight = n * path_strength / (n + path_strength)
    weighted_paths_df = path_stats_df.withColumns(
        {"weight": weight, "weighted_total": weight * total / n}
    )
    host_stats_df = write_scratch_table(
        weighted_paths_df.groupBy("host").agg(
            F.count("*").alias("paths"),
            F.sum("weight").alias("host_n"),
            F.sum("weighted_total").alias("host_total"),
        )
    )
    global_mean, host_strength = _estimate_between_host_params(
        host_stats_df, within_variance
    )
    leave_one_out_stats = (
        col("host_total") - col("weighted_total"),
        col("host_n") - weight,
    )
    host_prior = _smoothed_mean(*leave_one_out_stats, global_mean, host_strength)
    host_priors_df = join_groups_skew_aware(
        weighted_paths_df, host_stats_df, ["host"], "paths"
    ).withColumn("host_prior", host_prior)
    site_stats_df = write_scratch_table(
        host_priors_df.select("host", "path", "n", "total", "host_prior")
    )
    path_prior = _smoothed_mean(
        total - doc_prob, n - 1, col("host_prior"), path_strength
    )
    return (
        join_groups_skew_aware(docs_df, site_stats_df, ["host", "path"], "n")
        .withColumn("path_prior", path_prior)
        .drop("n", "total")
    )


def _estimate_within_host_params(path_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate the within-path variance and the strength of a host as the prior for its paths."""
    n, total = col("n"), col("total")
    host_moments_df = path_stats_df.groupBy("host").agg(
        F.sum(col("squares") - total * total / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("scale"),
    )
    sums = (
        host_moments_df.agg(*map(F.sum, host_moments_df.columns[1:])).fillna(0).first()
    )
    ss_within, dof_within, ss_between, dof_between, scale = sums
    within_variance = max(ss_within, 0.0) / dof_within if dof_within else 0.25
    return within_variance, _prior_strength(
        within_variance, ss_between, dof_between, scale
    )


def _estimate_between_host_params(
    host_stats_df: DataFrame, within_variance: float
) -> tuple[float, float]:
    """Estimate the global rate of good documents and its strength as the prior for hosts."""
    n, total = col("host_n"), col("host_total")
    ss_between = F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)
    moments = host_stats_df.agg(
        ss_between, F.count("*") - 1, F.sum(n) - F.sum(n * n) / F.sum(n)
    ).first()
    strength = _prior_strength(within_variance, *(moment or 0 for moment in moments))
    # Weight hosts by credibility so that one very large host does not dominate the global prior.
    global_mean = host_stats_df.agg(
        F.sum(total / (n + strength)) / F.sum(n / (n + strength))
    ).first()[0]
    return global_mean or 0.0, strength


def _prior_strength(
    within_variance: float, ss_between: float, dof_between: float, scale: float
) -> float:
    """Return the ratio of within-group variance to the variance of the true group means, clamped to the bounds."""
    excess_ss = ss_between - within_variance * dof_between
    if dof_between <= 0 or excess_ss <= 0:
        return _MAX_STRENGTH
    return min(max(within_variance * scale / excess_ss, _MIN_STRENGTH), _MAX_STRENGTH)


def _smoothed_mean(
    total: Column, count: Column, prior: Column | float, strength: float
) -> Column:
    mean = (total + strength * prior) / (count + strength)
    return least(
        greatest(mean, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )

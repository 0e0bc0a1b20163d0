"""Sales-opportunity (deal) statistics, level coding and sampling.

Will a deal be won?  These jobs describe the deal table: amount statistics and
correlations, a regression of total contract value, level counts and codes of
the categorical attributes, scaled stage durations, and exact seeded holdout
and bootstrap draws used by the deal classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sampling, stats
from tessera.session import table

AMOUNTS = ("tcv", "tem", "ffyr", "ffem")
CATEGORIES = ("status", "primary_competitor", "deal_type", "product_line_name", "service_line",
              "business_group", "industry_segment")
LEVEL_COLUMNS = CATEGORIES + ("industry_vertical",)
STAGE_DAYS = ("days_in_01", "days_in_02", "days_in_03", "days_in_04", "days_in_04a", "days_in_04b",
              "days_in_05", "days_in_current_stage")
HOLDOUT_ROWS = 30000
BOOTSTRAP_ROWS = 300000
SEED = 2024


def deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "opportunities")


def amount_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the four deal amounts."""
    return stats.summary_stats(deals(spark, data_dir), AMOUNTS, ddof=1)


def amount_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the amounts, over all rows and over pairwise-complete rows."""
    return stats.correlation_matrix(deals(spark, data_dir), AMOUNTS)


def tcv_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of total contract value on tem."""
    return stats.linear_fit(deals(spark, data_dir), "tcv", "tem")


def tcv_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA table of total contract value against tem as a numeric predictor."""
    return stats.regression_anova(deals(spark, data_dir), "tcv", "tem")


def tcv_attribute_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categorical attributes explain total contract value: one analysis of variance for each."""
    return stats.attribute_anova(deals(spark, data_dir), "tcv", LEVEL_COLUMNS)


def tcv_group_means_ci(spark: SparkSession, data_dir: str, by: str = "tem") -> DataFrame:
    """Mean total contract value per group of ``by`` with 95% t intervals."""
    return stats.group_mean_ci(deals(spark, data_dir), "tcv", by)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per level of every categorical attribute, the label included."""
    return stats.level_counts(deals(spark, data_dir), LEVEL_COLUMNS)


def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical attribute replaced by its 1-based code in sorted level order."""
    df = deals(spark, data_dir).select("opp_id", *CATEGORIES)
    return stats.encode_levels(df, CATEGORIES, keep=["opp_id"]).select("opp_id", *CATEGORIES)


def deal_holdout_split(spark: SparkSession, data_dir: str, n: int = HOLDOUT_ROWS, seed: int = SEED) -> DataFrame:
    """Exactly n opportunities drawn without replacement are train; the rest are test."""
    flagged = sampling.sample_flags(deals(spark, data_dir).select("opp_id"), ["opp_id"], n, seed, "train")
    return flagged.select("opp_id", F.when(F.col("train"), "train").otherwise("test").alias("role"))


def deal_bootstrap(spark: SparkSession, data_dir: str, n: int = BOOTSTRAP_ROWS, seed: int = SEED) -> DataFrame:
    """n draws with replacement from all opportunities: how often each was drawn."""
    counts = sampling.bootstrap_counts(deals(spark, data_dir).select("opp_id"), ["opp_id"], n, seed)
    return counts.select("opp_id", F.col("copies").cast("long"))


def amount_equal_width_bins(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Total contract value in 20 right-closed equal-width bins between its min and max."""
    return stats.equal_width_bins(deals(spark, data_dir).select("opp_id", "tcv"), "tcv", n)


def amount_symmetric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four elementary symmetric polynomials of each deal's four amounts."""
    return deals(spark, data_dir).select("opp_id", *stats.elementary_symmetric(AMOUNTS))


def standardize_stage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage-duration column centred by its mean and scaled by its sample deviation."""
    return stats.standardize(deals(spark, data_dir), STAGE_DAYS, center=True, keep=["opp_id"])

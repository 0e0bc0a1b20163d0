"""Post dumps: headerless tab-separated files of five fields, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_FIELDS = ("post_id", "author_id", "date", "text", "url")
NULL_MARK = "\\N"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scan_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless TSV post dumps; a missing trailing field and ``\\N`` are null, an empty field is empty text.

    Nothing is trimmed or unquoted, and only a line feed ends a post.
    """
    fields = F.split("value", "\t", len(POST_FIELDS))
    lines = spark.read.option("lineSep", "\n").text(path).select(fields.alias("f"))
    return lines.select(*[F.nullif(F.get("f", i), F.lit(NULL_MARK)).alias(n) for i, n in enumerate(POST_FIELDS)])


def typed_posts(raw: DataFrame) -> DataFrame:
    """The typed post table: ``posted_at`` parsed without zone (null when absent or unparsable)."""
    parsed = F.try_to_timestamp(F.col("date"), F.lit(DATE_FORMAT)).cast("timestamp_ntz")
    return raw.select("post_id", "author_id", parsed.alias("posted_at"), "text", "url")

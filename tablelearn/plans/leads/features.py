"""Readers and feature engineering for sales leads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.categories import ordinal_code, pattern_category
from tablelearn.operators.encoding import MISSING_LEVEL
from tablelearn.sources.tables import LEADS, read_table

# Contact roles in ascending order of purchasing authority.
CONTACTS = ("general line", "other", "manager", "owner")

# Website categories in priority order. The strict patterns require at least one preceding character.
WEBSITE_PATTERNS = {"org": "(?s).org", "net": "(?s).net", "com": "(?s).com"}
LOOSE_WEBSITE_PATTERNS = {"net": "net", "org": "org", "com": "com"}

# Sentinel that distinguishes a missing account from one with zero likes or followers.
NO_ACCOUNT = -1

AUDIENCE_COLUMNS = ("facebook_likes", "twitter_followers")
# Numeric model features. Here "contact" holds the ordinal-encoded contact role.
NUMERIC_FEATURES = ("contact", *AUDIENCE_COLUMNS)

DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "area_code": lambda: F.substring("phone_number", 1, 3),
    "contact_code": lambda: ordinal_code("contact", CONTACTS),
    "website_kind": lambda: pattern_category(
        "website", WEBSITE_PATTERNS, missing="none", unmatched="other"
    ),
    "website_kind_loose": lambda: pattern_category(
        "website", LOOSE_WEBSITE_PATTERNS, "none", "other"
    ),
    "business_type": lambda: F.coalesce("type_of_business", F.lit(MISSING_LEVEL)),
    "likes": lambda: F.coalesce("facebook_likes", F.lit(NO_ACCOUNT)),
    "followers": lambda: F.coalesce("twitter_followers", F.lit(NO_ACCOUNT)),
    "target": lambda: F.col("sale").cast("int"),
}


def lead_columns(*columns: str) -> list[Column]:
    """Return expressions for ``lead_id`` and the given source or derived columns."""
    return [
        DERIVED_COLUMNS[name]().alias(name) if name in DERIVED_COLUMNS else F.col(name)
        for name in ("lead_id", *columns)
    ]


def read_leads(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated leads with ``lead_id`` and the given source or derived columns.

    Duplicate rows are exact copies, so deduplication runs after the projection to reduce shuffle size.
    """
    return (
        read_table(spark, input_dir, LEADS).select(*lead_columns(*columns)).distinct()
    )


def lead_feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each lead's model features: area code, contact code, website categories and imputed missing values."""
    return read_leads(spark, input_dir, "split", *DERIVED_COLUMNS)

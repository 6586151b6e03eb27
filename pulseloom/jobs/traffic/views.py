"""Event types and filters for the user behaviour log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions import all_not_null

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"


def is_behavior(behavior_type: str) -> Column:
    """Check whether `behavior` equals the given type (case- and whitespace-sensitive)."""
    return F.col("behavior") == behavior_type


def filter_page_views(events: DataFrame) -> DataFrame:
    return events.where(is_behavior(VIEW))


def filter_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null `user_id` and `ts`."""
    return events.where(is_behavior(BUY) & all_not_null("user_id", "ts"))

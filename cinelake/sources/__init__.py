"""Feed declarations and readers."""

from cinelake.sources.feeds import BRIDGES, FEEDS, RAW_TABLES, Feed, silver_schema
from cinelake.sources.raw import (
    only_drops,
    read_delivery,
    read_raw,
    read_raw_table,
    read_untyped_csv,
)

__all__ = [
    "BRIDGES",
    "FEEDS",
    "RAW_TABLES",
    "Feed",
    "silver_schema",
    "only_drops",
    "read_delivery",
    "read_raw",
    "read_raw_table",
    "read_untyped_csv",
]

"""Readers for the raw feeds and writers for stored tables."""

from fieldspark.sources.raw import (FARM_FEEDS, TXN_SCHEMA, feed_schema,
                                    read_feed, read_txn)
from fieldspark.sources.tables import TableStore, materialize_table, materialize_view

__all__ = [
    "FARM_FEEDS", "TXN_SCHEMA", "feed_schema", "read_feed", "read_txn",
    "materialize_table", "materialize_view",
    "TableStore",
]

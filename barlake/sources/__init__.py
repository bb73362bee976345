"""Readers for the landed feed, the bar store and the request tables."""

from barlake.sources.tables import (
    read_table,
    read_feed,
    read_wide,
    read_stored_bars,
    work_dir,
)

__all__ = ["read_table", "read_feed", "read_wide", "read_stored_bars", "work_dir"]

"""Readers and writers: edge-list text, key/value text and the follow log."""

from trigon.sources.follows import clean_follow_events, dedupe_events, follow_pairs, read_follows

__all__ = [
    "clean_follow_events",
    "dedupe_events",
    "follow_pairs",
    "read_follows",
]

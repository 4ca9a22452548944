"""Incremental processing of stock updates and component changes: merges, history and replanning."""

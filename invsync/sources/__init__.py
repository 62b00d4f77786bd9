"""Readers: landed source tables, raw API pages and the target's own listings."""

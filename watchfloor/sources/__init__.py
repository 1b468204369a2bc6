"""Readers and writers: landing tables, raw CSV exports, curated tables and shared scratch space."""

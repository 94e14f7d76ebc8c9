"""Incremental table updates from change feeds, avoiding full reloads."""

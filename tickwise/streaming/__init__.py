"""Incremental and streaming maintenance of the bar and feature tables."""

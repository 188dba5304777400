"""Preparation of text corpora for language-model training.

Each module holds one operator with its own DataFrame interface and the job
that applies it to the corpus tables (``documents``, ``pages``,
``benchmark``, ``labels``).
"""

"""DataFrame-to-DataFrame operators over minute rows, bars and features.

Every operator takes the series key columns as ``keys`` (default venue and
symbol) and works on each series independently.
"""

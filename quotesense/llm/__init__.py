"""Operators for preparing text corpora: scoring, counting, matching, cleaning and formatting.

Nothing else in the library imports this subpackage.
"""

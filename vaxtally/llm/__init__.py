"""Operators that preprocess a text corpus for language model training.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column; ``jobs`` applies them
to a data directory. Nothing else in the library depends on this package.

Every operator processes full documents regardless of length and returns an empty result with the
usual schema for empty input. Each operator's docstring describes how it handles nulls, ties,
duplicate rows and column name collisions.
"""

from vaxtally.operators.arrow import register_pickle_by_value

register_pickle_by_value(__name__)

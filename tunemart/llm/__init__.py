"""Operators that turn raw web text into a corpus for training language models.

Most take a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignore all other
columns, regardless of name. Unless an operator documents otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- a null ``doc_id`` sorts last, and ids need not be unique;
- the output has one row per input row, so empty input produces empty output.
"""

from tunemart.operators.passes import register_pickle_by_value

register_pickle_by_value(__name__)

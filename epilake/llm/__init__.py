"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text``, and:

- treats null text as empty and never truncates its input;
- ignores all other columns regardless of name (filters pass them through unchanged);
- processes every row, including those with null or duplicate ids. Rows with the same id and text
  get the same result, and null ids sort last when the smallest id is selected;
- returns an empty DataFrame with its usual schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases as follows.
See each operator's docstring for additional rules.

- Null text is treated as an empty string.
- Rows with a null or duplicate ``doc_id`` are processed normally.
- Extra columns never cause conflicts, regardless of their names. Reports omit them, and
  functions that filter or rewrite a corpus pass them through unchanged.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

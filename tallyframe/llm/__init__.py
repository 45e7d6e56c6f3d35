"""Operators that prepare a corpus of documents for training language models.

Each takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it compares documents.
Unless documented otherwise, an operator:

- returns one row per input row, including duplicates, and no rows for an empty input;
- processes each text without truncation, and treats null text as empty;
- passes other columns through unchanged, but overwrites any with the name of an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

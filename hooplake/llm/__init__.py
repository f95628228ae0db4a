"""Operators that prepare text for training language models: filtering, deduplication, scoring and packing.

Unless documented otherwise, `documents` is a DataFrame with a bigint `doc_id` and a string `text`, and:

* Each row is one document, even if its id is null or duplicated. Empty input produces an empty result.
* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* Other columns are never read, regardless of their names. Functions that filter or rewrite documents pass them
  through unchanged, and functions that report on documents drop them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

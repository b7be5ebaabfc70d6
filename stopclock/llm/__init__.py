"""Prepare text corpora for language model training: filtering, deduplication, archiving and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Operators that evaluate documents return one row per input row, including duplicates.
- Other input columns pass through, unless a result column with the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is allowed and sorts last where order matters;
- duplicate rows produce identical results;
- an empty input produces an empty result with the same output schema;
- other columns are never read, and are overwritten if their name matches an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

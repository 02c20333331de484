"""Operators that prepare a text corpus for training language models.

Documents are rows with a long ``doc_id`` and a string ``text``. All operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- A null ``doc_id`` is a valid id, but non-null ids always take precedence over it.
- Rows with the same ``doc_id`` and ``text`` are duplicates of one document. Each gets the same
  result, and deduplication keeps one of them.
- Empty input produces an empty result with the usual schema.
- Operators that add a column overwrite any input column of that name and pass all others
  through. Operators that return a report read only ``doc_id`` and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

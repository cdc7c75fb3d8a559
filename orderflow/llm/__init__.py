"""Prepare LLM training data from a web crawl: archive, filter, deduplicate and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and share these conventions:

- Null text is treated as empty. Texts are never truncated, but each must fit in a single task.
- A document is identified by its ``doc_id`` and text. A null ID is valid and sorts last.
- Operators that add columns preserve all rows, including duplicates, and overwrite input columns with the
  same name. All other columns pass through.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

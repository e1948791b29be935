"""Text corpus preparation for model training: filtering, deduplication, mixing and storage.

Operators take a DataFrame of documents, with an integer ``doc_id`` and a ``text`` column, and add
columns to it. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, duplicate rows get identical results, and empty input
  produces empty output.
* Rows with the same id but different text are separate documents that tie when ordered by id.
* Other columns pass through regardless of name, but an output column overwrites an input column
  with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the small amount of task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

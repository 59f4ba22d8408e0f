"""Operators that prepare text corpora for training language models.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty, and long text is never truncated.
- Each input row produces one output row, even if its `doc_id` is null or duplicated.
- Other columns are not read, so they cannot cause name collisions. Operators that filter or
  rewrite documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preprocessing for language model training: filtering, cleaning, scoring and packing.

All operators read the `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- A null `doc_id` is treated as a regular ID.
- Each input row produces its own result. Rows with the same ID and text produce the same result.
- Other input columns are never read, so they cannot cause name collisions.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

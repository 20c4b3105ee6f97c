"""Text corpus preparation for language model training: filter, deduplicate, tokenize, shard.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Every row is a separate document, even if its ``doc_id`` is null or duplicated.
- Null text is treated as empty, and text of any length is processed without truncation.
- Other columns pass through, but an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

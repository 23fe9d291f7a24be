"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Document operators read the ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by ``(doc_id, text)``. Duplicate rows count as one document, and each gets that
  document's result. A null ``doc_id`` is a valid id and sorts first.
- Other columns are ignored, regardless of name. The ``drop_*`` functions pass them through unchanged.
- Empty input produces an empty result with the usual output schema.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``.
"""

from pyspark import cloudpickle

import keyloom

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(keyloom)

"""Text corpus preprocessing for language model training.

The operators take ``documents`` with an integer ``doc_id`` and a ``text``, and share these rules:

- Null text is treated as an empty string, and text is never truncated.
- Columns that an operator does not need are ignored, regardless of their names.
- Every row is a document, including duplicate rows and rows with a null or duplicate id. Ties are
  broken by ``rows.row_key``: ascending id, nulls last.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party packages. This requires
# that task code does not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

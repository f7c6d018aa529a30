"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. An operator that adds columns to its input overwrites
  existing columns of the same name and passes the rest through.
- Operators that compare documents treat rows with the same id as one document and skip rows
  with a null id: reports exclude those rows, and filters pass them through.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and null ids pass through like any other id;
- duplicate rows produce one result per occurrence;
- empty input produces an empty result with the usual schema;
- reports ignore extra columns, and filters pass them through unchanged regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

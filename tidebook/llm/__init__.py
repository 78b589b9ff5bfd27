"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` (string). They read only
the columns they document, so other columns never cause name conflicts. No other Tidebook module
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

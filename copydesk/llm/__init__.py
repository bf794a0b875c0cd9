"""Text corpus preparation for language model training.

The operators take DataFrames of documents, with at least `doc_id` and `text`, or of web pages. Each one documents how
it handles nulls, ties and duplicate rows. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Arrow functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

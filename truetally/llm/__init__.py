"""Text corpus preparation for language model training. See this package's `README.md` for a guide.

Operators read `doc_id` and `text`. Those that compute document metadata ignore all other columns.
Those that filter or transform documents pass other columns through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

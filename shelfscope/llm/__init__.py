"""Training data preparation for language models: filtering, deduplication, mixing and audits.

Nothing else in the library depends on this package. Its executor-side code is pickled by value,
so executors need NumPy, pandas, PyArrow and xxhash, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

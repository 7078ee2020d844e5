"""Operators that prepare text and embeddings for training language models.

Nothing else in the library depends on this subpackage. Its task code is pickled by value, so
executors need NumPy and PyArrow (plus `tokenizers`, `sentencepiece` and `zstandard` for token processing)
but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

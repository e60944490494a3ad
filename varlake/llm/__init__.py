"""Training-data operators: text extraction, filtering, de-duplication, scanning and tokenization.

Functions that run in Python workers are sent with the job, so executors
need numpy, pyarrow, xxhash, zstandard and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text-corpus operators: deduplication, quality, mixing, tokens, language
models, licence scans and vector search over tables of documents.

Functions of this subpackage that run inside tasks travel with the job, so
executors need numpy, pyarrow and the tokenizer libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

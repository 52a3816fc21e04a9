"""Operators that prepare text corpora for training language models.

The Python functions that run inside Spark tasks travel with each job, so executors need
PySpark and the libraries a job uses (numpy, pyarrow, tokenizers, sentencepiece), but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

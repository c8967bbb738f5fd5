"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to
whole tables.  The functions that run inside tasks travel with the job, so
executors need numpy, pyarrow and the tokenizer library, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

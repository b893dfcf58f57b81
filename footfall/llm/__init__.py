"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Documents are DataFrames with an integer `doc_id` and a `text` column. See `corpus` for the
conventions shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with the job, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with a long ``doc_id`` and a string ``text``. Each operator reads only the
columns it specifies, so the input may contain extra columns with any name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or pages.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its tasks, so Python workers need not have it
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

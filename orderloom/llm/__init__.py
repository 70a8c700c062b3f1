"""Prepare a text corpus for training language models: filter, deduplicate, mask and tokenize it.

A documents table has an integer ``doc_id`` column and a ``text`` column. Reporting operators read
only the columns they specify, and filtering operators pass all columns through, so additional
columns may have any name and may contain nulls.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

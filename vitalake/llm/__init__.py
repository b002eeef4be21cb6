"""Preparing text for language-model training: filtering, deduplication, mixing, sharding, token files and scoring.

Operators take DataFrames of whole documents and return DataFrames.  They
keep working tables in the session's shared checkpoint folder and need
nothing that is local to one machine.
"""

import sys

from pyspark import cloudpickle

# Functions run by workers travel with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

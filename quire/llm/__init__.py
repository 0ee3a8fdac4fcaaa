"""Operators that prepare text corpora for training language models.

Every module holds one operator that works on DataFrames; ``queries`` applies them to a folder of
tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks receive these modules together with the functions they run, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

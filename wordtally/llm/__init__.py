"""Operators for preparing training data: cleaning, de-duplicating, labelling, mixing and packing.

Functions of this package that run inside tasks are sent to the executors with
each job, so the executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

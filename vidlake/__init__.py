"""vidlake: load, enrich, search and link video-platform metadata with Spark.

Functions of this package that run inside Spark tasks (Pandas UDFs, block
scorers, model runners) are shipped to the workers by value, so executors
need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

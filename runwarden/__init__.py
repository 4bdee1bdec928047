"""runwarden: build tested tables and analyse the health of data-transform runs on Spark.

Functions defined in this package are pickled by value when Spark ships them
to Python workers, so executors need only PySpark, not an installed copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

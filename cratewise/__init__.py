"""Storage inventory and deduplication on Apache Spark.

Cratewise scans file trees and archives into a catalog, finds duplicated content, chooses the copy to keep and
produces a safety-checked cleanup plan. It plans deletions and never performs them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""tidewater: event analytics on Spark.

Sensor monitoring, click-through scoring, behaviour-log windows and word
counting, written as composable ``DataFrame -> DataFrame`` functions that run
the same way on a laptop and on a large cluster.

Sub-packages:

* ``sources``   - typed readers for the input tables, text landings and topics
* ``functions`` - column expressions (Java-compatible split, trim, hash, number text)
* ``operators`` - routing, running aggregates, alerts, windows, ranking, sketches
* ``sinks``     - payload builders and bulk writers for stores and topics
* ``streaming`` - Structured Streaming forms of the stateful jobs
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (pandas folds, set-up hooks) are pickled
# by value, so executors need nothing installed beyond PySpark itself.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""fieldkit: everyday data-science jobs as Spark DataFrame operators.

Sub-packages:

* ``sources``   readers and writers for the raw formats (comment JSON lines, page-count
                and access-log text, weather CSV, GPX documents, sensor files)
* ``functions`` column expressions (tokenising, time buckets, great-circle distance,
                colour spaces) and p-value helpers
* ``operators`` reusable DataFrame-in / DataFrame-out building blocks (group maxima with
                ties, exact quantiles, histograms, series positions, smoothers,
                hypothesis tests, nearest-neighbour joins)
* ``ml``        classifiers, scalers and projections
* ``plans``     the named analyses, one function per query, grouped by domain
* ``streaming`` incremental versions of the batch jobs on Structured Streaming
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Python functions shipped to executors (pandas UDFs, grouped maps) are pickled by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

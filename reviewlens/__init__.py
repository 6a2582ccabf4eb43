"""reviewlens: Spark jobs that clean, label, score and report on app-store
review feeds.

The few Python functions that run inside Spark tasks (reply validation,
caller-supplied model clients) are shipped to executors by value, so the
package does not have to be installed on every worker.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["jobs"]

"""Streaming jobs.

Spark loads a stateful processor first in a Python process beside its driver, which sees
neither the files added to the session (``addPyFile``) nor the caller's ``sys.path``.
So the code of the processors in this package travels with them, not only its name.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

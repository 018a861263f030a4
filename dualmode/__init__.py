"""dualmode: write a record-counting transformation once, run it on a table or a stream.

The package reads folders of delimited ``ts,key,val`` text files (and typed
readings), validates and counts them per key with Spark DataFrames, and runs
the very same transformations on Structured Streaming micro-batches, with
checkpointed, idempotent outputs and a reconciliation of stream against
batch.

Subpackages:

- ``functions``: Column expressions for the line grammar, tuple text and time buckets.
- ``sources``: readers and writers of text folders, tables and result folders.
- ``operators``: DataFrame-to-DataFrame transformations (parse, count, report).
- ``plans``: runnable jobs and reports over the feed tables.
- ``streaming``: streaming runners and stateful streaming jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, per-partition
# callbacks) travel by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

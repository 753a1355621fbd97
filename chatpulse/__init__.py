"""chatpulse: chat-stream analytics on PySpark.

Chat messages and broker records are labelled with a sentiment, reduced to
the dominant label per event-time minute and turned into controller
decisions. Every transformation is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so the same code runs on stored tables and on
Structured Streaming input.

Subpackages:

- ``chatpulse.functions``: column expressions (text repair, keys, seeded
  draws, decision encoding, log lines).
- ``chatpulse.operators``: DataFrame operators (ingest rules, directory,
  windowed mode, ordering, audits, sentiment models).
- ``chatpulse.sources``: declared schemas and readers/writers for tables,
  folders and Kafka topics.
- ``chatpulse.streaming``: continuous versions of the jobs with watermarks
  and checkpoints.
- ``chatpulse.plans``: end-to-end jobs, each callable as ``job(spark, tables_dir)``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, mapInPandas) are
# shipped with their code, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

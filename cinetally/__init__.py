"""cinetally: Spark jobs for film-rating analytics and a daily news-article ingest.

The package is a set of functions from DataFrames to DataFrames, grouped as

* ``sources``   - fixed-schema readers for the raw tables and text formats,
* ``sinks``     - versioned result tables (append, upsert, text tables) and JSON records,
* ``functions`` - column expressions (text, dates, genres, HTML text),
* ``operators`` - reusable relational building blocks (ranking, ordered scans,
  splits, sketches, similarity, bias models),
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``,
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python code (pandas UDFs, mapInPandas functions) with each
# task, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

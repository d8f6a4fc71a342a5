"""tickyard: a Spark-native market-data engine.

Turns exchange listings into a symbol master and a ranked universe, assembles
per-poll API responses into wide ticks, decodes and validates tick topics,
keeps a tick history and a latest-quote-per-symbol index, and derives daily
bars, indicators and screening labels. Every job is a DataFrame plan or a
Structured Streaming query; paths, URLs and formats are arguments.
"""

import sys

from pyspark import cloudpickle

from tickyard.session import get_session, shared_dir, scratch_path

# Functions handed to pandas UDFs are shipped by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session", "shared_dir", "scratch_path"]

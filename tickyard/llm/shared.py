"""Hand arrays to all executors through the shared checkpoint folder."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession

from tickyard.session import scratch_path


def share_array(spark: SparkSession, array: np.ndarray, name: str) -> str:
    """Write one array to the shared folder, from where each executor fetches a copy once.

    Returns the file's name for ``SparkFiles.get``; executors that start later fetch it as well.
    """
    buffer = io.BytesIO()
    np.save(buffer, array)
    target = scratch_path(spark, name) + ".npy"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(buffer.getvalue()))
    stream.close()
    context.addFile(target)
    return target.rpartition("/")[2]

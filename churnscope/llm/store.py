"""What the operators of this subpackage need from the cluster: intermediate
tables in the folder that all executors share, and this library's code on the
executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import churnscope
from churnscope.sources.tables import new_work_dir

_ARCHIVE = "churnscope-code.zip"


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read
    it back. This cuts the lineage: a lost executor costs no recomputation of
    what came before."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_code(spark: SparkSession) -> None:
    """Send this library to the Python workers, once per Spark context, so
    that it need not be installed there."""
    context = spark.sparkContext
    if any(os.path.basename(path) == _ARCHIVE for path in context._python_includes):
        return
    package = Path(churnscope.__file__).parent
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="churnscope-code-")), _ARCHIVE)
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)

"""Tables staged in the shared checkpoint folder, and their removal after use.

A staged table cuts lineage: a lost executor costs a read, not a recomputation.  Jobs return
lazy results that still read such tables, so a folder stays while any DataFrame built on it is
in use.  Later jobs of the session remove what no longer is, and the rest goes when the
driver's process ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinmill.session import fresh_folder


class Scratch:
    """Writes staged tables for one job.

    ``save`` returns the table as read back.  ``drop`` removes earlier folders of this object
    at once, where its job knows that nothing reads them any more.
    """

    # Folders of all jobs, each with a weak reference to what every plan that reads it holds.
    _in_use: list[tuple] = []

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label = spark, label
        self.folders: list[str] = []
        remove_unused(spark)

    def save(self, df: DataFrame) -> DataFrame:
        folder = fresh_folder(self.spark, self.label)
        df.write.parquet(folder)
        self.folders.append(folder)
        read = self.spark.read.schema(df.schema).parquet(folder)
        context = self.spark.sparkContext
        files = read._jdf.queryExecution().analyzed().relation().location()
        self._in_use.append((context, context._jvm.java.lang.ref.WeakReference(files), folder))
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(path)
        return read

    def drop(self, keep: int = 0) -> None:
        """Remove all written folders but the latest ``keep``."""
        old = self.folders[:len(self.folders) - keep]
        self.folders = self.folders[len(old):]
        for folder in old:
            _remove(self.spark, folder)
        Scratch._in_use = [entry for entry in self._in_use if entry[2] not in old]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def remove_unused(spark: SparkSession) -> None:
    """Remove the session's staged folders that no DataFrame reads any more."""
    own = [entry for entry in Scratch._in_use if entry[0] is spark.sparkContext]
    unused = [folder for _, reference, folder in own if reference.refersTo(None)]
    for folder in unused:
        _remove(spark, folder)
    Scratch._in_use = [entry for entry in own if entry[2] not in unused]

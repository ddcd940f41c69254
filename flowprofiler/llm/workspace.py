"""Tables that a job writes to the shared folder for itself and removes when they have served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofiler.sources.storage import fresh_folder


class Workspace:
    """Compact alternatives to a checkpoint: columns are stored as Parquet, and removed on request."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def keep(self, table: DataFrame) -> DataFrame:
        """Write ``table`` to a new folder and return a read of it, free of its lineage."""
        self.made.append(fresh_folder(self.spark, "tables"))
        table.write.parquet(self.made[-1])
        return self.spark.read.schema(table.schema).parquet(self.made[-1])

    def clear(self) -> None:
        """Remove the folders made by this workspace; reads of them must have ended."""
        context = self.spark.sparkContext
        for folder in self.made:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self.made = []

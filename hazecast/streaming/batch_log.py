"""An append-only sink for streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazecast.frames import conform_to_schema, create_empty_df
from hazecast.storage import Folder


class BatchLog:
    """An append-only sink that commits each micro-batch to its own folder, atomically and exactly once."""

    def __init__(self, folder: Folder, schema: StructType):
        self.spark = folder.spark
        self.schema = schema
        self._delivered = folder / "data"
        self._drafts = folder / "drafts"

    def deliver(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Commit a batch unless it is already committed, and return the committed rows."""
        target = self._delivered.create() / f"batch_id={batch_id}"
        if not target.exists():
            with self._drafts.working_child("batch") as temp_dir:
                conform_to_schema(batch_df, self.schema).write.parquet(
                    (temp_dir / "rows").path
                )
                (temp_dir / "rows").rename_to(target)
        return self.spark.read.schema(self.schema).parquet(target.path)

    def read(self) -> DataFrame:
        if not self._delivered.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._delivered.path)
            .select(*self.schema.names)
        )

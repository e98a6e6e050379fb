"""Lossless CSV and JSON exports that preserve arbitrary IDs, microsecond precision and nulls vs. empty strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.frames import create_empty_df
from hazecast.storage import Folder

_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = _TIME_OPTIONS | {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and an empty string as "". Spark reads both as null unless `nullValue` is
# set to a sentinel that cannot occur in the data.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "multiLine": "true",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}
JSON_OPTIONS = _TIME_OPTIONS | {
    "ignoreNullFields": "false",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


class ExportStore:
    """Read and write named exports, each in its own subdirectory of the output directory.

    Write methods overwrite the previous export and return a DataFrame that reads the written files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            (self.folder / f"{name}.csv").path
        )
        return self.read_csv(name, df.schema)

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(
            (self.folder / f"{name}.json").path
        )
        return self.read_json(name, df.schema)

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet((self.folder / f"{name}.parquet").path)
        return self.read_parquet(name, df.schema)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        return self._read(name, "csv", schema, _CSV_READ_OPTIONS)

    def read_json(self, name: str, schema: StructType) -> DataFrame:
        return self._read(name, "json", schema, JSON_OPTIONS)

    def read_parquet(self, name: str, schema: StructType) -> DataFrame:
        return self._read(name, "parquet", schema, {})

    def _read(
        self, name: str, file_format: str, schema: StructType, options: dict[str, str]
    ) -> DataFrame:
        """Read an export, or return an empty DataFrame if it does not exist."""
        export_dir = self.folder / f"{name}.{file_format}"
        if not export_dir.exists():
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.format(file_format)
            .schema(schema)
            .options(**options)
            .load(export_dir.path)
        )

"""Directory layout for the data and artifacts shared between jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from hazecast.sources.exports import ExportStore
from hazecast.sources.keyed_table import FEATURE_TABLE, KeyedTable
from hazecast.sources.parsed_responses import ParsedResponseTable
from hazecast.sources.registry import LocalModelStore, ModelRegistry


@dataclass(frozen=True)
class Workspace:
    """The root directory for tables, models, quarantined input and exports, and the active feature table."""

    spark: SparkSession
    folder: str
    table_name: str = FEATURE_TABLE.name
    table_version: int = FEATURE_TABLE.version

    def feature_table(self) -> KeyedTable:
        """Open the feature table for writing, creating it if it does not exist."""
        spec = replace(FEATURE_TABLE, name=self.table_name, version=self.table_version)
        return KeyedTable.get_or_create(self.spark, f"{self.folder}/tables", spec)

    def existing_feature_table(self) -> KeyedTable:
        """Open the existing feature table, for jobs that only read it."""
        return KeyedTable.open(
            self.spark, f"{self.folder}/tables", self.table_name, self.table_version
        )

    def parsed_responses(self) -> ParsedResponseTable:
        return ParsedResponseTable(self.spark, f"{self.folder}/parsed_responses")

    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.folder}/registry")

    def local_champions(self) -> LocalModelStore:
        return LocalModelStore(self.spark, f"{self.folder}/local_champions")

    def quarantine(self, dataset: str) -> str:
        return f"{self.folder}/quarantine/{dataset}"

    def exports(self, job: str) -> ExportStore:
        return ExportStore(self.spark, f"{self.folder}/exports/{job}")

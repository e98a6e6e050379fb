"""Access to the input tables in a data directory and the derived views shared across queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.ingest import load_readings
from hazecast.jobs.workspace import Workspace
from hazecast.models.model import Model
from hazecast.operators.cleaning import clean_observations, get_latest_observations
from hazecast.operators.examples import (
    DEFAULT_HORIZON,
    TrainingSet,
    select_horizon,
    label_horizons,
)
from hazecast.operators.features import get_latest_clean_features, with_features
from hazecast.operators.ordered import Layout, estimate_layout
from hazecast.schema import LOCATION_KEY, MODEL_INPUTS
from hazecast.sources.inputs import read_table
from hazecast.sources.registry import load_model
from hazecast.sources.responses import parse_responses
from hazecast.storage import create_scratch_dir

# Default reference time. Queries never read the system clock, so results are reproducible.
AS_OF = datetime(2024, 5, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def observations(self) -> DataFrame:
        return get_latest_observations(self.table("readings"))

    def clean_observations(self) -> DataFrame:
        return clean_observations(self.table("readings"))

    @cached_property
    def layout(self) -> Layout:
        """The block layout for skewed series, estimated once and reused across a query's window steps."""
        return estimate_layout(self.observations(), LOCATION_KEY, "timestamp")

    def features(self) -> DataFrame:
        return with_features(self.observations(), self.layout)

    def starting_rows(self) -> DataFrame:
        """Return each location's latest clean feature row, used to seed a recursive forecast."""
        return get_latest_clean_features(self.observations(), self.clean_observations())

    def labelled(
        self,
        horizons: Sequence[int],
        inputs: Sequence[str] = MODEL_INPUTS,
        timed: bool = False,
    ) -> DataFrame:
        """Apply `label_horizons` to the feature rows, using the same partitioning for features and labels."""

        def build_labelled_features(
            observations_df: DataFrame, layout: Layout
        ) -> DataFrame:
            return label_horizons(
                with_features(observations_df, layout), horizons, inputs, layout, timed
            )

        return self.layout.apply(self.observations(), build_labelled_features)

    def examples(
        self, horizon: int = DEFAULT_HORIZON, inputs: Sequence[str] = MODEL_INPUTS
    ) -> TrainingSet:
        return TrainingSet(
            select_horizon(self.labelled([horizon], inputs), horizon),
            tuple(inputs),
            horizon,
        )

    def parsed_responses(self) -> DataFrame:
        return parse_responses(self.table("payloads"))

    def champion(self) -> Model:
        return load_model(self.table("model_registry"))

    def workspace(self, *, features: bool = False, registry: bool = False) -> Workspace:
        """Create a scratch workspace, optionally building the feature table from readings and copying the registry."""
        workspace = Workspace(self.spark, create_scratch_dir(self.spark, "workspace"))
        if features:
            load_readings(workspace, self.table("readings"))
        if registry:
            workspace.registry().start_from(self.table("model_registry"))
        return workspace

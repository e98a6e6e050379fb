"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.backfill import BACKFILL_DAYS, backfill
from hazecast.jobs.cycle import run_cycle, run_id_for
from hazecast.jobs.dashboard import publish_dashboard, publish_run_dashboard
from hazecast.jobs.ingest import ingest_hourly, load_readings, repair_late_values
from hazecast.jobs.refit import forecast_by_run, refit_winners
from hazecast.jobs.source_check import check_source
from hazecast.jobs.training import train, train_per_location
from hazecast.jobs.workspace import Workspace
from hazecast.models.ensembles import FOREST_DEPTH
from hazecast.models.walk_forward import Learner, contestants
from hazecast.operators.examples import DEFAULT_HORIZON, build_training_set
from hazecast.plans.catalog import named_queries
from hazecast.plans.runs import model_leaderboard
from hazecast.schema import MODEL_INPUTS
from hazecast.session import build_session
from hazecast.sources.inputs import read_table, stream_table
from hazecast.sources.keyed_table import FEATURE_TABLE
from hazecast.sources.responses import read_landed, stream_landed_responses
from hazecast.streaming.dashboard import DailyMeans, LatestObservations
from hazecast.streaming.features import FeatureStream, ForecastStream
from hazecast.streaming.forecast_errors import ForecastErrors
from hazecast.streaming.ingest import ObservationUpsert, ResponseIngest
from hazecast.streaming.live import LiveForecastStream
from hazecast.streaming.marks import LateDataAudit

# Each streaming job and the tables that it reads.
STREAMS = {
    "ingest": (ResponseIngest, ["payloads"]),
    "upsert": (ObservationUpsert, ["readings"]),
    "features": (FeatureStream, ["readings"]),
    "forecasts": (ForecastStream, ["readings"]),
    "late-data": (LateDataAudit, ["readings"]),
    "latest": (LatestObservations, ["readings"]),
    "daily-means": (DailyMeans, ["readings"]),
    "forecast-errors": (ForecastErrors, ["readings", "issued_forecasts"]),
}


class _Invocation:
    """One call of the command line. Each public method is a subcommand, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def load(self) -> None:
        """Build the feature table from the whole log of readings."""
        load_readings(self._workspace(), self._table("readings"))

    def import_models(self) -> None:
        """Start the workspace's registry from the model_registry table."""
        self._workspace().registry().start_from(self._table("model_registry"))

    def ingest(self) -> None:
        """Add the observations that are newer than what each location has stored."""
        options = self._options
        ingest_hourly(
            self._workspace(),
            self._table("locations"),
            self._responses(),
            options.as_of,
            options.context,
        )

    def repair(self) -> None:
        """Apply late and corrected source values to the feature table."""
        repair_late_values(self._workspace(), self._responses())

    def backfill(self) -> None:
        """Rebuild recent features from the source and export a 72-hour forecast."""
        backfill(
            self._workspace(),
            self._responses(),
            self._options.as_of,
            self._options.days,
        )

    def train(self) -> None:
        """Evaluate, refit and register three models, and promote the best."""
        options = self._options
        train(
            self._workspace(),
            run_id_for(options.as_of),
            options.horizon,
            options.inputs,
            self._learners(),
        )

    def train_per_location(self) -> None:
        """Hold the contest for each location alone and store its champion."""
        workspace = self._workspace()
        features = workspace.existing_feature_table().read()
        examples = build_training_set(
            features, self._options.horizon, self._options.inputs
        )
        train_per_location(workspace, examples, self._learners())

    def refit_runs(self) -> None:
        """Refit each logged run's winner with the run's own horizon and inputs, and export its forecasts."""
        workspace = self._workspace()
        board = model_leaderboard(self._spark, self._options.data)
        refit_winners(workspace, self._table("training_runs"), board, self._learners())
        workspace.exports("refits").write_parquet(
            "forecasts", forecast_by_run(workspace)
        )

    def cycle(self) -> None:
        """Ingest, train and forecast in one run."""
        options = self._options
        sources = (self._table("locations"), self._responses())
        run_cycle(
            self._workspace(),
            *sources,
            options.as_of,
            self._learners(),
            options.horizon,
            options.inputs,
        )

    def dashboard(self) -> None:
        """Export the dashboard's tables from what the latest training run stored."""
        publish_run_dashboard(self._workspace())

    def dashboard_from_files(self) -> None:
        """Export the dashboard's tables with the scores that single-location runs left in artifact_files."""
        publish_dashboard(self._workspace(), self._table("artifact_files"))

    def check_source(self) -> None:
        """Read recent responses strictly and export a profile of them."""
        check_source(
            self._workspace(),
            self._responses(),
            self._options.as_of,
            self._options.days,
        )

    def stream(self) -> None:
        """Run a streaming job on input tables that are folders of arriving files."""
        options = self._options
        workspace = self._workspace()
        kind, tables = STREAMS[options.job]
        models = [workspace.registry()] if kind is ForecastStream else []
        job = kind(self._spark, f"{workspace.folder}/streams/{options.job}", *models)
        job.start(*map(self._stream, tables), every=options.every).awaitTermination()

    def serve(self) -> None:
        """Watch a landing folder, extend the feature table and publish a forecast for each response that adds rows."""
        workspace = self._workspace()
        job = LiveForecastStream(workspace, f"{workspace.folder}/streams/live")
        job.start(
            stream_landed_responses(self._spark, self._options.landing),
            every=self._options.every,
        ).awaitTermination()

    def query(self) -> None:
        """Run a named query, and show its first rows or write all of them."""
        rows = named_queries()[self._options.name](self._spark, self._options.data)
        if self._options.output:
            rows.write.parquet(self._options.output)
        else:
            rows.show(truncate=False)

    def _workspace(self) -> Workspace:
        return Workspace(
            self._spark,
            self._options.workspace,
            self._options.table,
            self._options.table_version,
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._options.data, name)

    def _stream(self, name: str) -> DataFrame:
        if name == "payloads" and self._options.landed:
            return stream_landed_responses(self._spark, self._options.landed)
        return stream_table(self._spark, self._options.data, name)

    def _learners(self) -> Sequence[Learner]:
        return contestants(self._options.forest_depth)

    def _responses(self) -> DataFrame:
        return (
            read_landed(self._spark, self._options.landed)
            if self._options.landed
            else self._table("payloads")
        )


def build_parser() -> argparse.ArgumentParser:
    arguments = {
        "--data": {"required": True, "help": "folder of the input tables"},
        "--workspace": {
            "required": True,
            "help": "folder of the feature table, registry, quarantine and exports",
        },
        "--table": {"default": FEATURE_TABLE.name, "help": "name of the feature table"},
        "--table-version": {
            "type": int,
            "default": FEATURE_TABLE.version,
            "help": "version of the feature table",
        },
        "--landed": {
            "help": "folder of responses as JSON lines, read in place of the payloads table"
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "UTC time; default: now",
        },
        "--days": {
            "type": int,
            "default": BACKFILL_DAYS,
            "help": "days of source history to read",
        },
        "--horizon": {
            "type": int,
            "default": DEFAULT_HORIZON,
            "help": "rows ahead to predict",
        },
        "--inputs": {
            "nargs": "+",
            "choices": MODEL_INPUTS,
            "default": MODEL_INPUTS,
            "metavar": "INPUT",
            "help": "the models' inputs in order; default: %(choices)s",
        },
        "--forest-depth": {
            "type": int,
            "default": FOREST_DEPTH,
            "help": "depth of the forest's trees",
        },
        "--context": {
            "choices": ["overlap", "stored"],
            "default": "overlap",
            "help": "where lags look back",
        },
        "--output": {"help": "new folder for the result as Parquet"},
        "--every": {
            "help": "keep running, with a batch at this interval, such as '1 hour'; default: catch up and end"
        },
        "landing": {"help": "folder in which responses land as JSON lines"},
        "job": {"choices": list(STREAMS)},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality features, training and forecasts."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable[[_Invocation], None], *names: str) -> None:
        subcommand = subcommands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subcommand.set_defaults(method=method)
        for name in names:
            subcommand.add_argument(name, **arguments[name])

    in_workspace = ("--workspace", "--table", "--table-version")
    from_source = (*in_workspace, "--data", "--landed")
    training = ("--horizon", "--inputs", "--forest-depth")
    add(_Invocation.load, *in_workspace, "--data")
    add(_Invocation.import_models, *in_workspace, "--data")
    add(_Invocation.ingest, *from_source, "--as-of", "--context")
    add(_Invocation.repair, *from_source)
    add(_Invocation.backfill, *from_source, "--as-of", "--days")
    add(_Invocation.train, *in_workspace, "--as-of", *training)
    add(_Invocation.train_per_location, *in_workspace, *training)
    add(_Invocation.refit_runs, *in_workspace, "--data", "--forest-depth")
    add(_Invocation.cycle, *from_source, "--as-of", *training)
    add(_Invocation.dashboard, *in_workspace)
    add(_Invocation.dashboard_from_files, *in_workspace, "--data")
    add(_Invocation.check_source, *from_source, "--as-of", "--days")
    add(_Invocation.stream, "job", *from_source, "--every")
    add(_Invocation.serve, "landing", *in_workspace, "--every")
    add(_Invocation.query, "name", "--data", "--output")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    options.method(
        _Invocation(SparkSession.getActiveSession() or build_session(), options)
    )

"""The model registry: an append-only Parquet table with one row per name and version.

Its size scales with training runs, not observations. Each row stores the model's parameters, so loading a model
reads a single row and nothing is pickled.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hazecast.frames import conform_to_schema, create_empty_df
from hazecast.functions.parsing import finite_or_null
from hazecast.models.model import Model, models_to_df
from hazecast.schema import LOCAL_MODEL_SCHEMA, MODEL_PARAMETERS_SCHEMA, build_schema
from hazecast.sources.inputs import SCHEMAS
from hazecast.storage import Folder

# Registered names always end in 24h. The actual horizon is stored with each version.
MODEL_NAME_FORMAT = "aqi_%s_24h"
CHAMPION_NAME = MODEL_NAME_FORMAT % "champion"

ENTRY_SCHEMA = build_schema(SCHEMAS["model_registry"], run_id=LongType())

LOCAL_MODELS_PER_FILE = 60

# Loaded models are sent to every executor. This many tree nodes take about 180 MB.
MAX_LOADED_NODES = 5_000_000


class ModelRegistry:
    """A persistent, single-writer model registry. A missing folder is treated as an empty registry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def start_from(self, entries_df: DataFrame) -> None:
        """Initialize a new registry with a copy of another registry's entries."""
        _conform_to_entry_schema(entries_df).write.parquet(self.folder.path)

    def entries(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_df(self.spark, ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(self.folder.path)

    def has_run(self, run_id: int) -> bool:
        return not self.entries().where(F.col("run_id") == run_id).isEmpty()

    def register(self, candidates_df: DataFrame) -> None:
        """Append candidates as the next versions of their names, in run order, skipping any already registered.

        The new entries are written to a single file, so the append is atomic.
        """
        entries_df = self.entries()
        max_versions_df = entries_df.groupBy("name").agg(
            F.max("version").alias("highest")
        )
        version = F.coalesce("highest", F.lit(0)) + F.row_number().over(
            Window.partitionBy("name").orderBy("run_id")
        )
        new_entries_df = (
            candidates_df.join(entries_df, ["name", "run_id"], "left_anti")
            .join(max_versions_df, "name", "left")
            .withColumn("version", version)
            .withColumn(
                "model_id", F.shiftrightunsigned(F.xxhash64("name", "version"), 1)
            )
        )
        self.folder.append_parquet(
            _conform_to_entry_schema(new_entries_df).coalesce(1).write
        )


class LocalModelStore:
    """A table with one model per location. It scales with locations, so jobs join it and never collect it in full."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def replace(self, models_df: DataFrame) -> None:
        """Overwrite all models. Spark reads thousands of rows per batch, so forests need small files to fit in memory."""
        models_df.write.mode("overwrite").option(
            "maxRecordsPerFile", LOCAL_MODELS_PER_FILE
        ).parquet(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(LOCAL_MODEL_SCHEMA).parquet(self.folder)

    def load(self, location_id: str) -> Model:
        models = _collect_models(
            self.read().where(F.col("location_id") == location_id).limit(1)
        )
        if not models:
            raise LookupError(f"There is no model for location {location_id!r}")
        return models[0]


def build_candidate_entries(leaderboard_df: DataFrame) -> DataFrame:
    """Add a registry name and description to every model on a leaderboard."""
    return leaderboard_df.withColumns(
        {
            "name": F.format_string(MODEL_NAME_FORMAT, "model_key"),
            "description": F.format_string(
                "%s from training run %d", "model_name", "run_id"
            ),
        }
    )


def build_champion_entries(leaderboard_df: DataFrame) -> DataFrame:
    """Build a champion entry for each run's best model, regardless of the previous champion's score."""
    description = F.format_string(
        "%s, the winner of training run %d", "model_name", "run_id"
    )
    return leaderboard_df.where("is_champion").withColumns(
        {"name": F.lit(CHAMPION_NAME), "description": description}
    )


def get_champion_history(entries_df: DataFrame) -> DataFrame:
    """Return all champion versions, each with the preceding version's RMSE as `previous_rmse`."""
    previous_rmse = F.lag(finite_or_null(F.col("rmse"))).over(
        Window.partitionBy("name").orderBy("version")
    )
    return entries_df.where(F.col("name") == CHAMPION_NAME).withColumn(
        "previous_rmse", previous_rmse
    )


def get_latest_versions(entries_df: DataFrame) -> DataFrame:
    """Return the latest version of each model name, regardless of its metrics."""
    version_rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("version"))
    )
    return (
        entries_df.withColumn("recency", version_rank)
        .where(F.col("recency") == 1)
        .drop("recency")
    )


def find_model(entries_df: DataFrame, name: str) -> Model | None:
    """Load the latest version of the named model, or return None if it is not registered."""
    models = _collect_models(
        entries_df.where(F.col("name") == name).orderBy(F.desc("version")).limit(1)
    )
    return models[0] if models else None


def load_model(entries_df: DataFrame, name: str = CHAMPION_NAME) -> Model:
    model = find_model(entries_df, name)
    if model is None:
        raise LookupError(
            f"The registry has no model named {name}; a training run registers one"
        )
    return model


def load_versions(
    entries_df: DataFrame, name: str = CHAMPION_NAME
) -> Iterator[list[Model]]:
    """Load all versions of a model that have stored parameters, in batches small enough to send to executors."""
    versions_df = entries_df.where(
        (F.col("name") == name) & F.col("intercept").isNotNull()
    )
    batches: list[list[int]] = []
    remaining_capacity = -1
    for version, n_nodes in sorted(
        versions_df.select("version", _count_tree_nodes()).collect()
    ):
        if n_nodes > remaining_capacity:
            batches.append([])
            remaining_capacity = MAX_LOADED_NODES
        batches[-1].append(version)
        remaining_capacity -= n_nodes
    return (
        _collect_models(versions_df.where(F.col("version").isin(batch)))
        for batch in batches
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a single model outside the registry, including its feature list and horizon."""
    models_to_df(spark, [model]).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`."""
    return collect_single_model(
        spark.read.schema(MODEL_PARAMETERS_SCHEMA).parquet(path)
    )


def collect_single_model(df: DataFrame) -> Model:
    """Collect a single row of stored parameters as a model."""
    return _collect_models(df.limit(1))[0]


def _collect_models(df: DataFrame) -> list[Model]:
    """Collect a small DataFrame as models. Model size is checked on the executors, before any transfer."""
    size_error = F.raise_error(
        f"A model with over {MAX_LOADED_NODES} tree nodes is too large to send to executors"
    )
    checked_trees = F.when(
        _count_tree_nodes() > MAX_LOADED_NODES, size_error
    ).otherwise(F.col("trees"))
    table = df.withColumn("trees", checked_trees).toArrow()
    if table["intercept"].null_count:
        raise LookupError(
            "This version was registered from logged predictions; its parameters were not kept"
        )
    return [Model.from_arrow(table.slice(i, 1)) for i in range(len(table))]


def _count_tree_nodes() -> Column:
    return F.expr("aggregate(trees, 0L, (total, tree) -> total + size(tree))")


def _conform_to_entry_schema(df: DataFrame) -> DataFrame:
    """Conform `df` to the registry schema, filling missing columns with null."""
    return conform_to_schema(
        df.withColumns(
            {name: F.lit(None) for name in ENTRY_SCHEMA.names if name not in df.columns}
        ),
        ENTRY_SCHEMA,
    )

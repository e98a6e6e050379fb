"""Per-location state store for streaming jobs. Each micro-batch writes only its changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.frames import union_all
from hazecast.schema import LOCATION_KEY
from hazecast.sources.snapshots import Snapshots
from hazecast.storage import Folder

COMPACTION_INTERVAL = 16


class LocationStateStore:
    """Stores one delta per batch, containing all state rows for the locations that changed.

    Deltas are compacted into a base snapshot every `fold_every` batches.
    """

    def __init__(
        self, folder: Folder, schema: StructType, fold_every: int = COMPACTION_INTERVAL
    ):
        self._fold_every = fold_every
        self._bases = Snapshots(folder / "base", schema)
        self._changes = Snapshots(
            folder / "changes",
            schema,
            [f"slot-{slot}" for slot in range(fold_every + 1)],
        )

    def before(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return the state prior to `batch_id` for the locations in `batch_df`."""
        batch_locations = batch_df.select(*LOCATION_KEY).distinct()
        return _keep_latest_layer(
            self._layers(batch_id // self._fold_every, batch_id).join(
                batch_locations, LOCATION_KEY, "left_semi"
            )
        )

    def save(self, batch_id: int, updates: DataFrame) -> None:
        """Replace the state of the locations in `updates`. Saving a batch is idempotent."""
        self._changes.save(batch_id, updates)
        if (batch_id + 1) % self._fold_every == 0:
            self._bases.save(batch_id // self._fold_every, self._through(batch_id))

    def last_batch(self) -> int:
        """Return the ID of the latest saved batch, or -1 if there is none."""
        return self._changes.latest_stamp()["number"]

    def latest(self) -> DataFrame:
        return self._through(self.last_batch())

    def _through(self, batch_id: int) -> DataFrame:
        return _keep_latest_layer(
            self._layers(max(batch_id, 0) // self._fold_every, batch_id + 1)
        )

    def _layers(self, n_compactions: int, end_batch_id: int) -> DataFrame:
        deltas = [
            self._changes.before(batch_id + 1)
            for batch_id in range(n_compactions * self._fold_every, end_batch_id)
        ]
        layers = [self._bases.before(n_compactions), *deltas]
        return union_all(
            df.withColumn("_layer", F.lit(layer_index))
            for layer_index, df in enumerate(layers)
        )


def _keep_latest_layer(layers: DataFrame) -> DataFrame:
    latest_layer = F.max("_layer").over(Window.partitionBy(*LOCATION_KEY))
    return (
        layers.withColumn("_top", latest_layer)
        .where("_layer = _top")
        .drop("_layer", "_top")
    )

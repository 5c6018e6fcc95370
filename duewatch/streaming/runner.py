"""Source and sink configuration and query startup for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duewatch.config import Settings
from duewatch.plans.inputs import Inputs
from duewatch.session import session_settings
from duewatch.sources.folders import Folder
from duewatch.sources.warehouse import read_table_stream

_SETTINGS_FILE = "_settings"
# State grows with the ledger, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one deployment of a streaming job.

    Source files arrive in `<landing>/<table>`, and `inputs` provides the static tables. `output`
    holds the job's tables and checkpoints, which must be kept together: starting the job with the
    same directory resumes it. With `catch_up`, the job processes all available data and stops;
    otherwise it runs in the background and triggers at most one micro-batch per `interval`. Each
    micro-batch adds a version directory to the job's tables, which are compacted automatically.
    """

    inputs: Inputs
    landing: str
    output: str
    catch_up: bool = False
    files_per_batch: int = 1000
    interval: timedelta = timedelta(minutes=1)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @property
    def settings(self) -> Settings:
        return self.inputs.settings

    def landing_of(self, table: str) -> str:
        """Return a table's landing directory, creating it if it doesn't exist."""
        landing_dir = Folder(self.spark, f"{self.landing}/{table}")
        landing_dir.create()
        return landing_dir.path

    def path_of(self, name: str) -> str:
        return f"{self.output}/{name}"

    def feed(self, table: str) -> DataFrame:
        """Read a table as a stream. Override this to read from a message broker instead."""
        return read_table_stream(
            self.spark, self.landing_of(table), table, self.files_per_batch
        )

    def start(
        self, writer: DataStreamWriter, checkpoint_name: str = "main"
    ) -> StreamingQuery:
        """Start or resume one of the job's queries."""
        self._check_settings()
        writer = writer.option(
            "checkpointLocation", self.path_of(f"progress/{checkpoint_name}")
        )
        conf = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds():f} seconds"
            )
        with session_settings(self.spark, conf):
            query = writer.start()
        if self.catch_up:
            query.awaitTermination()
        return query

    def store_batches(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to `write_batch`, which must be idempotent.

        Evaluating a batch updates the streaming state, so `write_batch` must consume the whole
        batch exactly once. Otherwise, it must cache the batch with `held`.
        """
        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def _check_settings(self) -> None:
        """Raise if settings changed, to avoid mixing as-of times, thresholds or layouts."""
        output_dir = Folder(self.spark, self.output)
        settings = repr(self.settings)
        if not output_dir.has(_SETTINGS_FILE):
            output_dir.write_text(_SETTINGS_FILE, settings)
        elif (saved_settings := output_dir.read_text(_SETTINGS_FILE)) != settings:
            raise ValueError(f"{self.output} can only be resumed with {saved_settings}")


@contextmanager
def held(batch: DataFrame) -> Iterator[int]:
    """Eagerly cache `batch` for the duration of a `with` block and yield its row count."""
    try:
        yield batch.persist().count()
    finally:
        batch.unpersist()

"""Streaming ingestion of files from a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tapelake.folders import Folder
from tapelake.sources.partitioned import PARQUET_V2_OPTIONS

BYTES_PER_BATCH = 2**30

# By default the file source skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first. The path can be a directory or a single file.

    A backlog is processed in micro-batches of ``files_per_batch`` files if set, otherwise about ``BYTES_PER_BATCH``.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return _read_file_stream(spark, path, schema, **rate_limit)


@dataclass(frozen=True)
class OrderedFeed:
    """A feed of the files landing at ``path``, for jobs that must receive rows ordered by the ``order`` column.

    Modification times don't reflect row order when files are copied or written in parallel. New data is therefore
    range-partitioned into staging files under ``folder``, which are moved in order to an inbox that jobs read.
    File location tracks progress, so it survives restarts. The inbox retains its copy of the rows until you delete it.
    """

    path: str
    schema: StructType
    order: str
    folder: Folder
    bytes_per_batch: int = BYTES_PER_BATCH

    def stream(self) -> DataFrame:
        """Stream rows from the inbox. Each micro-batch contains all rows the job has not yet processed."""
        self._inbox.mark("_INBOX")
        return (
            self.folder.spark.readStream.schema(self.schema)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(self._inbox.path)
        )

    def sort_new_files(self) -> None:
        """Range-partition the rows that landed since the last call and queue them after the already staged files."""

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            writer = (
                batch_df.repartitionByRange(self.order)
                .withColumn("delivery", lit(batch_id))
                .write
            )
            writer = writer.options(
                partitionOverwriteMode="dynamic",
                maxRecordsPerFile=0,
                **PARQUET_V2_OPTIONS,
            )
            writer.parquet(self._waiting.path, mode="overwrite", partitionBy="delivery")

        writer = _read_file_stream(
            self.folder.spark, self.path, self.schema, maxFileAge=_MAX_FILE_AGE
        ).writeStream
        writer = writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).trigger(availableNow=True)
        writer.foreachBatch(stage_batch).start().awaitTermination()

    def admit(self, num_batches: int = 1) -> bool:
        """Move the next staged files to the inbox, about ``bytes_per_batch`` per batch. Return whether any remain."""
        admitted_bytes = 0
        staged_batches = _list_numbered_entries(self._waiting, "delivery=")
        for file in (
            file
            for batch_folder in staged_batches
            for file in _list_numbered_entries(batch_folder, "part-")
        ):
            if admitted_bytes >= num_batches * self.bytes_per_batch:
                return True
            admitted_bytes += file.size()
            file.move_into(self._inbox)
        return False

    @property
    def _waiting(self) -> Folder:
        return self.folder / "waiting"

    @property
    def _inbox(self) -> Folder:
        return self.folder / "inbox"


def process_backlog(
    start_query: Callable[..., StreamingQuery | None],
    *feeds: OrderedFeed,
    growth: int = 1,
) -> None:
    """Run a job over the backlog in ordered batches. Call again to resume after an interruption or pick up new files.

    ``start_query`` receives the feeds' streams. It must return a query that terminates once caught up, or await its
    own queries. No files are admitted while the job runs, so it never sees a row without all earlier rows.

    Each batch is ``growth`` times the size of the previous one. If a batch can rewrite all earlier output, a growth
    factor above 1 keeps the total work linear in the backlog size rather than quadratic.
    """
    for feed in feeds:
        feed.sort_new_files()
    has_more, num_batches = [True], 1
    while any(has_more):
        has_more = [feed.admit(num_batches) for feed in feeds]
        num_batches *= growth
        if query := start_query(*(feed.stream() for feed in feeds)):
            query.awaitTermination()


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str | int
) -> DataFrame:
    if Folder(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _list_numbered_entries(folder: Folder, prefix: str) -> list[Folder]:
    """List the entries whose names start with ``prefix``, sorted by the number that follows it."""
    names = sorted(
        folder.names(f"{prefix}*"),
        key=lambda name: int(name.removeprefix(prefix).partition("-")[0]),
    )
    return [folder / name for name in names]

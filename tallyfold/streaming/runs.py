"""Output, checkpoint and trigger settings for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.files import Files

START_POSITIONS = ("earliest", "latest")

_PAIRED_WITH = "_paired_with"

MicroBatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Run:
    """Settings shared by all streaming jobs.

    If ``interval_seconds`` is set, the job runs until stopped. Otherwise it processes the available data and
    terminates. In both cases it resumes from ``checkpoint``, which is bound to ``output`` on the first start.
    """

    output: str
    checkpoint: str
    interval_seconds: int | None = None

    @classmethod
    def under(cls, base_dir: str, interval_seconds: int | None = None) -> "Run":
        return cls(base_dir, f"{base_dir}/checkpoint", interval_seconds)

    def check_unused(self, spark: SparkSession) -> None:
        """Raise ``FileExistsError`` if a stream has already been started on the output directory."""
        if Files(spark).exists(f"{self.output}/{_PAIRED_WITH}"):
            raise FileExistsError(
                f"{self.output} holds an earlier run, which only its own checkpoint can continue"
            )

    def pair_folders(self, spark: SparkSession) -> None:
        """Bind the output and checkpoint directories to each other with marker files.

        A new checkpoint resets micro-batch IDs, so using it with an existing output would overwrite rows.
        """
        files = Files(spark)
        if not files.exists(f"{self.checkpoint}/{_PAIRED_WITH}"):
            self.check_unused(spark)
            files.write_text(f"{self.checkpoint}/{_PAIRED_WITH}", self.output)
        if not files.exists(f"{self.output}/{_PAIRED_WITH}"):
            files.write_text(f"{self.output}/{_PAIRED_WITH}", self.checkpoint)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self.pair_folders(stream.sparkSession)
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds")

    def each_micro_batch(
        self, stream: DataFrame, handler: MicroBatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        return self.writer(stream).outputMode(mode).foreachBatch(handler).start()

    def position(self, stream: DataFrame, start_position: str) -> None:
        """Set the start position of a new job. A job that has run before resumes from its checkpoint.

        For ``latest``, the offsets of existing data are committed to the checkpoint without reading the data.
        """
        if start_position not in START_POSITIONS:
            raise ValueError(
                f"the start position must be one of {', '.join(START_POSITIONS)}, not {start_position}"
            )
        files = Files(stream.sparkSession)
        marker_path = f"{self.checkpoint}/start-position"
        if files.exists(marker_path):
            return
        if start_position == "latest":
            replace(self, interval_seconds=None).each_micro_batch(
                stream, lambda *_: None
            ).awaitTermination()
        files.write_text(marker_path, start_position)

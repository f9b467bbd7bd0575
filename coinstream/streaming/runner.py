"""Run a streaming query over a finite backlog and report where its output landed.

Jobs here read the raw tables with ``readStream`` and keep their checkpoints and sinks under the
session's shared work folder, so a restarted job resumes from its checkpoint: offsets already
committed are not read again and sinks are written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coinstream.session import input_tag, scratch_scope, work_path


def stream_paths(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of a streaming job over the tables under ``root``."""
    base = work_path(spark, "streams", job, input_tag(root))
    return f"{base}/checkpoint", f"{base}/output"


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Give everything available now to ``update``, batch by batch.

    Scratch tables of a batch go when it is done, so a stream that runs for months needs no more space.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            update(batch, batch_id)

    run_available(stream.writeStream.foreachBatch(run), checkpoint, name)

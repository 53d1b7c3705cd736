"""Start streaming queries with an available-now or processing-time trigger."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint_path`.

    With a trigger interval such as `"5 minutes"`, the query runs indefinitely; without one, it
    processes the available data and stops. No query uses a watermark, as rows arrive years late.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )

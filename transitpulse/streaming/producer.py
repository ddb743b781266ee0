"""The producer as a stream: capture files in, keyed messages out.

Captures arrive as files, each holding whole captures. A file is never split
across micro-batches, so frames can be assembled per capture inside one
batch. Every batch publishes to its own ``batch=<id>`` part of a file topic
(or to Kafka), and a replayed batch rewrites the same part, so after a
restart no message is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from transitpulse.operators import feed
from transitpulse.sources.messages import FILE_FORMATS, write_messages
from transitpulse.streaming.runner import trigger_options

FRAME_KEY = ["capture_id", "line_no"]


def capture_message_stream(
    lines: DataFrame,
    topic: str,
    checkpoint: str,
    fmt: str = "kafka",
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery:
    """Publish the messages of every arriving capture file."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = feed.encode_frames(feed.assemble_frames(batch))
        target = f"{topic}/batch={batch_id}" if fmt in FILE_FORMATS else topic
        write_messages(messages, target, fmt=fmt, headers=FRAME_KEY, **options)

    return (
        lines.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )

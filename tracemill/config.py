"""Job parameters shared by the batch and streaming enrichment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import Optional, Sequence


@dataclass(frozen=True)
class TraceConfig:
    """Windows and names that steer the enrichment.

    send_window: how far apart (broker time) a SEND and its message may be.
    ack_window: how far apart an ACK and its located SEND may be.
    consume_window: how far apart a CONSUME and its located SEND may be.
    header_name: name of the message header that carries the correlation id.
    topics: business topics to read; None reads all of them.
    topic_pattern: alternatively, a regular expression the topic must match.
    commit_chunk_offsets: commit matching orders each (position, group) by
        trace-log offset; the log is cut into chunks of this many offsets so
        that one very busy key is spread over many tasks.
    """

    send_window: timedelta = timedelta(minutes=5)
    ack_window: timedelta = timedelta(minutes=2)
    consume_window: timedelta = timedelta(days=1)
    header_name: str = "correlationId"
    topics: Optional[Sequence[str]] = None
    topic_pattern: Optional[str] = None
    commit_chunk_offsets: int = 1 << 20
    output_topic: str = "_aggregatedTrace"


DEFAULT_CONFIG = TraceConfig()


def micros(window: timedelta) -> int:
    """A window as whole microseconds."""
    return (window.days * 86_400 + window.seconds) * 1_000_000 + window.microseconds

"""Helpers for fault injection and publishing messages to topics in batches."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from quoteloom.deployment import Deployment
from quoteloom.schemas import MESSAGE_SCHEMA, Feed
from tests.builders import write_parquet_file

INJECTED_FAILURE_MESSAGE = "crash staged by the test"


@contextmanager
def crashing(owner: type, method: str, after_it: bool = True) -> Iterator[None]:
    """Patch `method` to raise (after running, if `after_it`) and expect that error in the block."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after_it:
            original(*args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def publish_messages(deployment: Deployment, feed: Feed, messages: list[dict]) -> None:
    """Write messages to a new file in the topic directory, giving it the latest modification time."""
    topic_dir = Path(deployment.home, "topics", feed.topic)
    file_index = len(list(topic_dir.glob("*.parquet")))
    path = topic_dir / f"{file_index}.parquet"
    write_parquet_file(path, MESSAGE_SCHEMA, messages)
    os.utime(path, (file_index + 1, file_index + 1))


def split_into_thirds(rows: list) -> list[list]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]

"""HTTP client for bulk indexing. Runs on executors."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sends a request body and returns the response's status and body.
Transport = Callable[[bytes], tuple[int, bytes]]

# HTTP statuses that indicate a transient search cluster failure.
_RETRYABLE_STATUSES = {429, 502, 503, 504}
_DELETE_NOT_FOUND = ("delete", 404)


def http_transport(
    url: str, headers: Mapping[str, str], timeout: float = 120
) -> Transport:
    """Create a transport that posts to the `_bulk` endpoint of the cluster at `url`."""
    endpoint = f"{url.rstrip('/')}/_bulk"
    all_headers = {"Content-Type": "application/x-ndjson", **headers}

    def post(body: bytes) -> tuple[int, bytes]:
        request = urllib.request.Request(endpoint, body, all_headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()

    return post


def send_bulk(
    transport: Transport,
    actions: Sequence[str],
    attempts: int = 5,
    pause_seconds: float = 0.5,
) -> None:
    """Send bulk actions (action/document pairs or deletes), trying up to `attempts` times.

    Actions that fail with a retryable status or a connection error are retried with exponential
    backoff. Any other error raises, which fails the task and eventually the job.
    """
    for attempt in range(attempts):
        if not actions:
            break
        if attempt:
            time.sleep(pause_seconds * 2 ** (attempt - 1))
        try:
            actions = _send_and_collect_retries(transport, actions)
        except OSError:
            if attempt + 1 == attempts:
                raise
    if actions:
        raise RuntimeError(
            f"the index stayed busy; {len(actions)} documents were not accepted"
        )


def _send_and_collect_retries(
    transport: Transport, actions: Sequence[str]
) -> Sequence[str]:
    status, body = transport(("\n".join(actions) + "\n").encode())
    if status in _RETRYABLE_STATUSES:
        return actions
    if status != 200:
        raise RuntimeError(
            f"bulk request failed with {status}: {body.decode(errors='replace')}"
        )
    to_retry = []
    for action, item in zip(actions, json.loads(body)["items"], strict=True):
        [(op_type, result)] = item.items()
        if result["status"] in _RETRYABLE_STATUSES:
            to_retry.append(action)
        elif (
            result["status"] >= 300 and (op_type, result["status"]) != _DELETE_NOT_FOUND
        ):
            raise RuntimeError(f"the index refused a document: {result}")
    return to_retry

"""Chat-completions client for use inside Spark tasks, with retries and failover."""

import json
import math
import os
import re
import time
import urllib.error
import urllib.request
from collections import Counter
from collections.abc import Callable, Sequence
from http.client import HTTPException
from typing import NamedTuple

TIMEOUT_SECONDS = 60

# A retry delay longer than this is treated as an exhausted daily quota.
DAILY_QUOTA_WAIT_SECONDS = 3600

_BAD_REQUEST_STATUSES = (400, 413, 422)
_ACCESS_DENIED_STATUSES = (401, 402, 403, 404)
_MAX_ERROR_BODY_BYTES = 4096
_DAILY_QUOTA_PATTERN = re.compile("per.?day|daily", re.IGNORECASE)
_UNIT_SECONDS = {"ms": 0.001, "milli": 0.001, "s": 1, "m": 60, "h": 3600}
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_DURATION_PATTERN = rf"({_NUMBER_PATTERN}) ?({'|'.join(_UNIT_SECONDS)})[a-z]*"


class Endpoint(NamedTuple):
    """A model and its URL. The API key is read from the executor environment to keep it out of query plans and logs."""

    url: str
    model: str
    key_variable: str | None = None


SendFn = Callable[[Endpoint, str], str]


def post_chat(endpoint: Endpoint, prompt: str) -> str:
    """Send one prompt to the endpoint and return the model's response text."""
    body = {
        "model": endpoint.model,
        "messages": [{"role": "user", "content": prompt}],
        "temperature": 0,
        "response_format": {"type": "json_object"},
    }
    request = urllib.request.Request(
        endpoint.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    if endpoint.key_variable:
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ.get(endpoint.key_variable, '')}"
        )
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return json.load(response)["choices"][0]["message"]["content"]


class FailoverClient:
    """Client that sends each request to the first available endpoint.

    Throttled or unavailable endpoints are retried after a backoff. An endpoint is disabled only if it denies
    access or exhausts its daily quota. Each request is tried up to ``attempts`` times per endpoint.
    """

    def __init__(
        self, endpoints: Sequence[Endpoint], send: SendFn, attempts: int
    ) -> None:
        self.usable = list(dict.fromkeys(endpoints))
        self._send = send
        self._attempts = attempts
        self._ready_at = dict.fromkeys(endpoints, -math.inf)
        self._last_error = "no endpoint is configured"

    def ask(self, prompt: str) -> tuple[str | None, str | None]:
        """Return ``(response, None)`` on success, or ``(None, last_error)`` if every endpoint fails."""
        attempt_counts = Counter()
        while candidates := [
            endpoint
            for endpoint in self.usable
            if attempt_counts[endpoint] < self._attempts
        ]:
            now = time.monotonic()
            endpoint = min(
                candidates, key=lambda candidate: max(self._ready_at[candidate], now)
            )
            if self._ready_at[endpoint] > now:
                time.sleep(self._ready_at[endpoint] - now)
            attempt_counts[endpoint] += 1
            try:
                return self._send(endpoint, prompt), None
            except Exception as error:
                if not self._worth_retrying(endpoint, error, attempt_counts[endpoint]):
                    attempt_counts[endpoint] = self._attempts
        return None, self._last_error

    def _worth_retrying(
        self, endpoint: Endpoint, error: Exception, attempt: int
    ) -> bool:
        """Record the error, back off or disable the endpoint as needed, and return whether to retry it."""
        status, body, retry_after = _parse_http_error(error)
        self._last_error = f"{endpoint.model}: {error} {body}".rstrip()
        delay = parse_retry_delay(retry_after, self._last_error)
        if status in _BAD_REQUEST_STATUSES or (
            delay is None and not isinstance(error, OSError | HTTPException)
        ):
            return False
        quota_exhausted = (
            _DAILY_QUOTA_PATTERN.search(self._last_error)
            if delay is None
            else delay > DAILY_QUOTA_WAIT_SECONDS
        )
        if status in _ACCESS_DENIED_STATUSES or quota_exhausted:
            self.usable.remove(endpoint)
            return False
        self._ready_at[endpoint] = time.monotonic() + (
            2**attempt if delay is None else delay
        )
        return True


def parse_retry_delay(retry_after: str, message: str) -> float | None:
    """The seconds that a ``Retry-After`` header asks for, or else a message such as "try again in 1m2.5s"."""
    if re.fullmatch(_NUMBER_PATTERN, retry_after.strip()):
        return float(retry_after)
    if match := re.search(
        rf"(?:again in|retry[ _-]?(?:in|after|delay))\W+((?:{_DURATION_PATTERN} ?)+)",
        message.lower(),
    ):
        return sum(
            float(amount) * _UNIT_SECONDS[unit]
            for amount, unit in re.findall(_DURATION_PATTERN, match[1])
        )
    return None


def _parse_http_error(error: Exception) -> tuple[int | None, str, str]:
    """Return the status code, body and ``Retry-After`` header of an HTTP error."""
    if not isinstance(error, urllib.error.HTTPError):
        return None, "", ""
    try:
        body = error.read(_MAX_ERROR_BODY_BYTES)
    except OSError:
        body = b""
    return (
        error.code,
        str(body or b"", "utf-8", "replace"),
        (error.headers or {}).get("Retry-After", ""),
    )

"""Retry writes that fail with transient storage errors.

Spark already retries failed tasks. This covers the operations it doesn't retry: listing, committing and renaming.
"""

import logging
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")

log = logging.getLogger(__name__)

# Matches transient error messages from the JVM and Hadoop file systems.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"ConnectException|SocketException|TimeoutException|RetriableException|SafeModeException"
    r"|connection (reset|refused|aborted|closed)|timed out|(temporarily|service) unavailable|SlowDown",
    re.IGNORECASE,
)


def is_transient(error: Exception) -> bool:
    return isinstance(error, ConnectionError | TimeoutError) or bool(
        _TRANSIENT_ERROR_PATTERN.search(str(error))
    )


@dataclass(frozen=True)
class RetryPolicy:
    """A retry policy with linear backoff: the delay grows by `pause_seconds` after each failed attempt."""

    attempts: int = 5
    pause_seconds: float = 10.0

    def run(self, action: Callable[[], Result]) -> Result:
        """Run an idempotent action with retries. Non-transient errors are raised immediately."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except Exception as error:
                if not is_transient(error):
                    raise
                log.warning(
                    "Attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                time.sleep(attempt * self.pause_seconds)
        return action()

"""Status logging for job stages. Attach a logging handler to forward it to chat or paging."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("tallyhouse.jobs")


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log whether the enclosed block succeeded or failed, and how long it took."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        logger.error(
            "%s: failed after %.1f s: %s", name, time.monotonic() - start_time, error
        )
        raise
    logger.info("%s: succeeded in %.1f s", name, time.monotonic() - start_time)

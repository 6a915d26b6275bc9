"""Web archives: write pages as WARC files, read them back, and index their captures."""

from tallyhouse.llm.warc.archives import read_pages, write_archives
from tallyhouse.llm.warc.index import capture_histories, capture_runs, resolve_revisits

__all__ = [
    "capture_histories",
    "capture_runs",
    "read_pages",
    "resolve_revisits",
    "write_archives",
]

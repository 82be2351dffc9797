"""Custom exceptions raised by the jobs."""


class MissingDataError(RuntimeError):
    """A required table or raw input does not exist."""


class NotConvergedError(RuntimeError):
    """An iterative fit reached its iteration limit before converging."""


class JobCancelledError(RuntimeError):
    """A job was cancelled without changing any data visible to readers."""


class ConcurrentWriteError(RuntimeError):
    """Two jobs wrote to the same table concurrently; the slower job's write was not committed."""

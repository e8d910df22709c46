"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """A job input is missing or invalid."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first, so this write was based on stale state."""


class ReconciliationError(RuntimeError):
    """A layer has missing or unexpected rows compared with its upstream layer."""

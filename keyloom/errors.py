"""Custom exceptions raised by the library."""


class Refused(Exception):
    """Raised when a job aborts before writing any data because its input or metadata is invalid."""


class ConcurrentWriteError(Refused):
    """Raised when another job modified a table after this job read it. The write is not committed."""

"""Custom exceptions raised by the pipeline."""


class CupelError(Exception):
    """Base class for the library's exceptions."""


class ManifestError(CupelError):
    """A manifest can't be executed safely."""


class TransferError(CupelError):
    """A download failed after all retries."""


class HeaderMismatchError(CupelError):
    """A CSV file's header doesn't match its dataset's columns."""


class MalformedRecordError(CupelError):
    """A CSV record has the wrong number of fields, or a value that doesn't match its column's type."""


class MissingDatasetError(CupelError):
    """A dataset required by a job hasn't been written."""


class RewrittenSourceError(CupelError):
    """An export changed records already loaded into silver, so appending its files would duplicate rows."""


class UnparseableDatesError(CupelError):
    """A strict load encountered unparseable date strings."""


class ConsistencyError(CupelError):
    """Newly written data failed validation and was not published."""

"""Exceptions raised when a job cannot start or continue."""


class CloakroomError(Exception):
    """Base class for all errors raised by this library."""


class MissingColumnError(CloakroomError):
    """A requested column does not exist, so the intended data would be left unprotected."""


class SourceError(CloakroomError):
    """An input is missing, empty or not in the expected format."""


class SchemaMismatchError(CloakroomError):
    """A write would change a table's schema, but schema changes are not enabled."""


class AlreadyProtectedError(CloakroomError):
    """The requested protection has already been applied to a column."""


class DuplicateKeyError(CloakroomError):
    """A key table contains multiple entries for the same customer."""


class VerificationError(CloakroomError):
    """Data read back from storage does not match the input."""

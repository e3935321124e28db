"""Storage for job outputs. Table files are immutable and are never deleted."""

from marketframe.storage.database import Database
from marketframe.storage.keyed import UpsertTable
from marketframe.storage.scratch import materialize, release
from marketframe.storage.tables import VersionedTable

__all__ = ["Database", "UpsertTable", "VersionedTable", "materialize", "release"]

"""Cursors that track each workflow's read progress. A job commits its cursor only after its data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tiffin.storage.files import Journal


class CursorStore:
    """Stores each workflow's settings as string key-value pairs in a separate journal.

    Workflows share no files, so jobs on different schedules cannot conflict.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, workflow: str) -> dict[str, str]:
        """Return a workflow's settings, or an empty dict if none have been stored."""
        journal = self._journal(workflow)
        return journal.read(journal.last_number())

    def store(self, workflow: str, settings: Mapping[str, object]) -> None:
        """Update settings. ``None``, the high-water mark of an empty batch, leaves a setting unchanged."""
        journal = self._journal(workflow)
        version = journal.last_number()
        existing = journal.read(version)
        updated = existing | serialize_settings(settings)
        if updated != existing:
            journal.write(version + 1, updated)

    def _journal(self, workflow: str) -> Journal:
        return Journal(self.spark, f"{self.path}/{workflow}")


def serialize_settings(settings: Mapping[str, object]) -> dict[str, str]:
    """Convert setting values to strings for storage, dropping ``None`` values."""
    return {name: str(value) for name, value in settings.items() if value is not None}

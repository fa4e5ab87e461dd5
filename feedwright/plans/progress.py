"""Checkpointing of each job's completed days and their input row counts."""

from __future__ import annotations

from collections.abc import Mapping

from feedwright.files import Journal
from feedwright.sinks import Warehouse


class ProgressTracker:
    """Track completed days per job. A day becomes pending again if its input row count changes."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._journal = Journal(warehouse.spark, warehouse.path(f"progress/{name}"))
        self._entry, self._sizes = self._journal.latest()

    def pending(self, job: str, row_counts: Mapping[int, int]) -> list[int]:
        """Return the days that ``job`` has not completed or whose input row count has changed."""
        saved_counts = self._sizes.get(job, {})
        return sorted(
            day
            for day, count in row_counts.items()
            if saved_counts.get(str(day)) != count
        )

    def finish(self, job: str, row_counts: Mapping[int, int]) -> None:
        """Mark days as complete. Compute ``row_counts`` before the job reads its input."""
        self._sizes.setdefault(job, {}).update(
            {str(day): count for day, count in row_counts.items()}
        )
        self._entry += 1
        self._journal.publish(self._entry, self._sizes)

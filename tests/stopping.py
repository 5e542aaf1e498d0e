"""Fault injection helpers that crash a job after its files are written but before they are published."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from outskirts.sources.files import Location


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_publishing(part_of_path: str):
    """Patch ``Location.move_to`` to raise :class:`SimulatedCrash` if the target path contains ``part_of_path``."""
    original_move_to = Location.move_to

    def failing_move(source: Location, target: Location) -> None:
        if part_of_path in target.path:
            raise SimulatedCrash(f"stopped before {target.path}")
        original_move_to(source, target)

    with patch.object(Location, "move_to", failing_move):
        yield


def list_paths_recursively(directory: Location) -> set[Path]:
    return set(Path(directory.path).rglob("*"))

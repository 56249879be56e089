"""Atomically publish a new version of a directory tree without deleting earlier versions."""

from collections.abc import Iterator
from contextlib import contextmanager

from cartlake.storage.files import Folder
from cartlake.storage.journal import Journal


def get_current_version_folder(root: Folder) -> Folder:
    """Return the latest version published under `root`, or `root` itself if it is unversioned."""
    latest_commit = Journal(root / "_editions").latest()
    return root / latest_commit["folder"] if latest_commit else root


@contextmanager
def new_edition(root: Folder) -> Iterator[Folder]:
    """Yield an empty folder and publish it as the current version if the block succeeds."""
    version_folder = root.new_child("edition")
    yield version_folder
    Journal(root / "_editions").add({"folder": version_folder.name})

"""Crash-safe directory replacement."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from tallyhouse.sources.files import Location


def run_name(label: str = "run") -> str:
    """Return a unique run name that sorts chronologically."""
    return f"{datetime.now():%Y%m%d-%H%M%S}-{label}-{uuid.uuid4().hex[:8]}"


class FolderSwap:
    """Replaces a subset of the entries in ``live_dir`` as an all-or-nothing operation.

    New entries are staged first, so they can be derived from the existing ones. A single rename
    commits them, and they are then moved into place. Nothing is deleted: old entries are archived
    under ``<work_dir>/replaced``.

    Args:
        work_dir: a directory on the same file system. Defaults to ``<live_dir>/_swap``.
        order: names of the entries to move first, in order.
    """

    def __init__(
        self,
        live_dir: Location,
        work_dir: Location | None = None,
        order: Sequence[str] = (),
    ):
        self._live = live_dir
        self._work = work_dir or live_dir / "_swap"
        self._committed = self._work / "committed"
        self._order = order

    @contextmanager
    def replacing(self) -> Iterator[Location]:
        """Yield a staging directory whose entries replace same-named live entries on success."""
        self.finish()
        staging_dir = self._work / "staging" / run_name()
        yield staging_dir / "new"
        staging_dir.move_to(self._committed)
        self.finish()

    def is_unfinished(self) -> bool:
        """Return whether a swap has been committed but not fully applied."""
        return self._committed.exists()

    def finish(self) -> None:
        """Apply any committed swap, resuming where it left off if it was interrupted."""
        if not self.is_unfinished():
            return
        new_dir = self._committed / "new"
        old_dir = self._committed / "old"
        pending_names = new_dir.names("[0-9A-Za-z]*")
        for name in dict.fromkeys([*self._order, *pending_names]):
            if name not in pending_names:
                continue
            if (self._live / name).exists():
                (self._live / name).move_to(old_dir / name)
            (new_dir / name).move_to(self._live / name)
        self._committed.move_to(self._work / "replaced" / run_name())

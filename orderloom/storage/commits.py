"""Atomic commit protocol for a folder of data files, with crash recovery.

New files are staged in a sibling folder. Writing a small commit record commits the change, and
only then are files moved. If the moves are interrupted, the next writer completes them::

    orders/part-*.parquet             current data files only
    _orders/commit/<write>.json       latest commit record
    _orders/staged/<write>/           files waiting to be moved into place
    _orders/retired/<write>/          data files and commit record superseded by a write

Retired files are deleted only if this process wrote them. The rest are left to a retention job.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from orderloom.storage import files
from orderloom.storage.scratch import temporary_folder

WHOLE_FOLDER = ""

# Spark embeds the write job's UUID in part file names. Commit record names also contain a UUID.
_UUID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_own_ids: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """A commit record: its name, replaced paths, new folder size and metadata (``notes``)."""

    write: str
    replaces: list[str]
    bytes: int
    notes: dict


@dataclass(frozen=True)
class CommittedFolder:
    """A single-writer folder with atomic commits. Relative paths are empty or start with "/"."""

    spark: SparkSession
    path: str

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if there is none."""
        commit_json = files.read_last_file(self.spark, self._beside("commit"), ".json")
        return Commit(**json.loads(commit_json)) if commit_json else None

    def recover(self) -> Commit | None:
        """Finish any pending moves and return the latest commit. Only the writer may call this."""
        commit = self.latest()
        if commit and files.exists(self.spark, self._beside("staged", commit.write)):
            self._move_files(commit)
        return commit

    def files_in_transit(self, commit: Commit) -> dict[str, list[str]] | None:
        """Return the active files by base folder if the commit has pending moves, else None."""
        staged_dir = self._beside("staged", commit.write)
        if not files.exists(self.spark, staged_dir):
            return None
        stale_prefixes = tuple(f"{path}/" for path in self._still_to_retire(commit))
        table_files = dict(files.walk_files(self.spark, self.path))
        return {
            self.path: [
                name
                for name in table_files
                if not f"{name}/".startswith(stale_prefixes)
            ],
            staged_dir: [name for name, _ in files.walk_files(self.spark, staged_dir)],
        }

    def new_draft(self) -> str:
        """Return a temporary output path on the same file system for a commit's files."""
        return f"{temporary_folder(self.spark, self._beside('staged'))}/rows"

    def commit(
        self, temp_dir: str, paths_to_replace: Sequence[str], metadata: dict
    ) -> None:
        """Atomically replace the given paths with the files a single job wrote to ``temp_dir``."""
        spark = self.spark
        previous_commit = self.recover()
        version = (
            int(previous_commit.write.partition("-")[0]) + 1 if previous_commit else 1
        )
        commit_name = f"{version:08d}-{uuid.uuid4()}"
        first_file, _ = next(files.walk_files(spark, temp_dir), ("", 0))
        _own_ids.update(_extract_uuids(commit_name), _extract_uuids(first_file))

        existing_paths = [
            path for path in paths_to_replace if files.exists(spark, self.path + path)
        ]
        if not previous_commit and files.list_names(spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files that were not written as a table"
            )
        total_bytes = files.size(spark, temp_dir)
        if previous_commit and WHOLE_FOLDER not in paths_to_replace:
            total_bytes += previous_commit.bytes - sum(
                files.size(spark, self.path + path) for path in existing_paths
            )
        commit = Commit(commit_name, existing_paths, total_bytes, metadata)

        files.move(spark, temp_dir, self._beside("staged", commit_name))
        commit_path = self._beside("commit", f"{commit_name}.json")
        files.create_text(spark, commit_path, json.dumps(asdict(commit)))
        self._move_files(commit)
        self._remove_if_own(self._beside("retired", commit_name))

    def leftovers(self) -> list[str]:
        """List the folders containing retired files or uncommitted writes."""
        commit = self.latest()
        folders = [
            self._beside(subdir, name)
            for subdir in ("retired", "staged")
            for name in files.list_names(self.spark, self._beside(subdir))
        ]
        active_staged_dir = commit and self._beside("staged", commit.write)
        return [folder for folder in folders if folder != active_staged_dir]

    def _move_files(self, commit: Commit) -> None:
        """Apply a commit's moves idempotently. The staged folder moves last to mark completion."""
        staged_dir, retired_dir = (
            self._beside(subdir, commit.write) for subdir in ("staged", "retired")
        )
        for name in files.list_names(self.spark, self._beside("commit")):
            if name != f"{commit.write}.json":
                files.move(
                    self.spark, self._beside("commit", name), f"{retired_dir}/{name}"
                )
        for path in self._still_to_retire(commit):
            files.move(self.spark, self.path + path, f"{retired_dir}/rows{path}")
        files.merge(self.spark, staged_dir, self.path)
        if files.exists(self.spark, staged_dir):
            files.move(self.spark, staged_dir, f"{retired_dir}/emptied")

    def _still_to_retire(self, commit: Commit) -> list[str]:
        retired_dir = self._beside("retired", commit.write, "rows")
        return [
            path
            for path in commit.replaces
            if not files.exists(self.spark, retired_dir + path)
        ]

    def _remove_if_own(self, retired_dir: str) -> None:
        if all(
            _own_ids & _extract_uuids(path)
            for path, _ in files.walk_files(self.spark, retired_dir)
        ):
            files.remove(self.spark, retired_dir)

    def _beside(self, *path_parts: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return "/".join([parent, f"_{name}", *path_parts])


def _extract_uuids(path: str) -> set[str]:
    return set(_UUID_PATTERN.findall(path.rpartition("/")[2]))

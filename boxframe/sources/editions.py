"""Versioned output with a commit log, so that existing data is never overwritten.

Data is written to a new directory, then a numbered commit file under ``_published`` records which directories are
current. Readers follow the latest commit, so they see either the complete new result or the previous one, never a
mix of two runs or partial output from a failed one. If two runs overlap, the one that finishes later fails.
"""

import json
import uuid
from typing import Any

from boxframe.sources.storage import create_file, file_exists, list_names, open_file

COMMIT_LOG_DIR = "_published"


def read_latest_commit(root: str) -> dict[str, Any] | None:
    """Return the latest commit at ``root``, or None if nothing has been committed."""
    commit_files = list_names(f"{root}/{COMMIT_LOG_DIR}")
    if not commit_files:
        return None
    with open_file(f"{root}/{COMMIT_LOG_DIR}/{commit_files[-1]}") as stream:
        return json.loads(stream.read())


def allocate_next_version(previous_commit: dict[str, Any] | None) -> tuple[int, str]:
    """Return the version number following ``previous_commit`` and a directory name unique to this attempt."""
    number = previous_commit["number"] + 1 if previous_commit else 1
    return number, f"edition-{number:06d}-{uuid.uuid4().hex[:8]}"


def commit_version(root: str, number: int, **metadata: Any) -> None:
    commit_path = f"{root}/{COMMIT_LOG_DIR}/{number:012d}.json"
    if file_exists(commit_path):
        raise FileExistsError(
            f"Another run has published edition {number} of {root} meanwhile"
        )
    with create_file(commit_path) as stream:
        stream.write(json.dumps({"number": number, **metadata}).encode())

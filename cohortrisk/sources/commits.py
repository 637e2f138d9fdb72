"""Commit directories of a batch table. Only those with a ``_SUCCESS`` marker are visible."""

import re
from collections.abc import Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from cohortrisk.sources.files import glob_paths

COMMIT_DIR_PATTERN = re.compile(r"(?:(\d+)-to-)?(\d+)-(batch|snapshot)-(?:(\w*)-)?\w+")
GLOB_CHARACTERS = r"[\\*?\[\]{}]"


class Commit(NamedTuple):
    """A committed directory holding one batch, or compacted batches ``first_no`` to ``batch_no``.

    A snapshot contains the whole table and supersedes all earlier commits.
    """

    batch_no: int
    first_no: int
    is_snapshot: bool
    fingerprint: str
    path: str


def new_commit(
    table_dir: str,
    batch_no: int,
    is_snapshot: bool,
    fingerprint: str,
    first_no: int | None = None,
) -> Commit:
    first_no = batch_no if first_no is None else first_no
    batch_range = "-to-".join(
        f"{number:08d}" for number in sorted({first_no, batch_no})
    )
    kind = "snapshot" if is_snapshot else "batch"
    dir_name = "-".join(filter(None, [batch_range, kind, fingerprint, uuid4().hex]))
    return Commit(
        batch_no, first_no, is_snapshot, fingerprint, f"{table_dir}/{dir_name}"
    )


def list_commits(spark: SparkSession, table_dir: str) -> list[Commit]:
    """List a table's commits in batch order. A plain Parquet table has none."""
    commits = {}
    escaped_dir = re.sub(GLOB_CHARACTERS, r"\\\g<0>", table_dir)
    for marker in glob_paths(spark, f"{escaped_dir}/*-{{batch,snapshot}}-*/_SUCCESS"):
        commit_dir = marker.rpartition("/")[0]
        if match := COMMIT_DIR_PATTERN.fullmatch(commit_dir.rpartition("/")[2]):
            first_no, last_no, kind, fingerprint = match.groups("")
            bounds = int(last_no), int(first_no or last_no)
            commits.setdefault(
                bounds, Commit(*bounds, kind == "snapshot", fingerprint, commit_dir)
            )
    return sorted(commits.values())


def get_active_commits(commits: Iterable[Commit]) -> list[Commit]:
    """Return non-overlapping commits from the latest snapshot onward, preferring compacted ones."""
    active_commits = []
    for commit in sorted(commits, key=lambda c: (-c.batch_no, c.first_no)):
        if not active_commits or commit.batch_no < active_commits[-1].first_no:
            active_commits.append(commit)
            if commit.is_snapshot:
                break
    return active_commits[::-1]

"""Single-writer coordination using fencing tokens, so a crash leaves no stale lock.

A writer claims its tables by atomically creating the next numbered claim file. Only the latest
claim is valid, so writers never block. All output is staged as a draft in the claim's own folder
and moved into place if the claim is still valid.

A writer could stall between that check and the move, so a new claim first renames the draft folders
of all earlier claims. An earlier move has then either completed and is visible to the new writer,
or can no longer succeed. This requires a file system with atomic renames, such as HDFS or POSIX.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bugmart.storage import (
    create_if_absent,
    find,
    get_max_sequence_number,
    make_folder,
    move,
    register_created_path,
    remove_if_owned,
)


class ClaimLostError(RuntimeError):
    """Raised when another writer supersedes this claim. Retry after that writer finishes."""


@dataclass(frozen=True)
class WriteClaim:
    """Exclusive write access, valid while ``number`` is the latest claim in ``folder``."""

    spark: SparkSession
    folder: str
    number: int

    @property
    def drafts(self) -> str:
        """The folder for this claim's uncommitted writes."""
        return f"{self.folder}/drafts-{self.number}"

    def check(self) -> None:
        """Raise ``ClaimLostError`` if there is a later claim."""
        if find(self.spark, self.folder, f"claim-{self.number + 1}"):
            raise ClaimLostError(
                f"A later writer has taken over from claim {self.number} in {self.folder}."
                " Run this one again when that has ended."
            )

    @contextmanager
    def creating(self, target_dir: str) -> Iterator[str]:
        """Yield a draft folder and atomically rename it to a new ``target_dir`` on success."""
        with self._draft() as draft_dir:
            yield draft_dir
            make_folder(self.spark, target_dir.rpartition("/")[0])
            self.check()
            move(self.spark, draft_dir, target_dir)

    @contextmanager
    def adding_to(self, target_dir: str) -> Iterator[str]:
        """Yield a draft folder and move its Parquet files into ``target_dir`` on success."""
        with self._draft() as draft_dir:
            yield draft_dir
            file_names = find(self.spark, draft_dir, "*.parquet")
            self.check()
            for name in file_names:
                move(self.spark, f"{draft_dir}/{name}", f"{target_dir}/{name}")

    @contextmanager
    def _draft(self) -> Iterator[str]:
        self.check()
        try:
            yield f"{self.drafts}/{uuid.uuid4().hex}"
        except Exception:
            # A renamed draft folder causes various errors, so report a lost claim as the cause.
            self.check()
            raise


@contextmanager
def claimed(spark: SparkSession, folder: str) -> Iterator[WriteClaim]:
    """Acquire the claim in ``folder``, superseding any running, finished or crashed writer."""
    make_folder(spark, folder)
    number = get_max_sequence_number(spark, folder, "claim") + 1
    while not create_if_absent(spark, f"{folder}/claim-{number}"):
        number += 1
    for name in find(spark, folder, "drafts-*"):
        if int(name.removeprefix("drafts-")) < number:
            _mark_draft_abandoned(spark, folder, name, number)
    claim = WriteClaim(spark, folder, number)
    make_folder(spark, claim.drafts)
    register_created_path(claim.drafts)
    yield claim
    remove_if_owned(spark, claim.drafts)


def list_abandoned_drafts(spark: SparkSession, folder: str) -> list[str]:
    """List the draft folders left by crashed or superseded writers. These are never read."""
    latest_draft_name = f"drafts-{get_max_sequence_number(spark, folder, 'claim')}"
    draft_names = find(spark, folder, "{abandoned,drafts}-*")
    return [f"{folder}/{name}" for name in draft_names if name != latest_draft_name]


def _mark_draft_abandoned(
    spark: SparkSession, folder: str, name: str, number: int
) -> None:
    try:
        move(spark, f"{folder}/{name}", f"{folder}/abandoned-{name}-at-{number}")
    except OSError:
        # A missing folder is fine: its owner just finished, or another writer renamed it first.
        if find(spark, folder, name):
            raise

"""Publish all outputs of each period under stable paths, with a checksum listing for comparing them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.keys import PERIOD
from tallyward.plans.publish import PeriodFacts, publish, section_path
from tallyward.runtime import materialize, move, path_exists, scratch_path
from tallyward.sinks.published import (
    CHECKSUMS_FILE,
    PublishedSnapshot,
    PublishedFolder,
    PublishedVersion,
)
from tallyward.storage import Record


class HandoverFolder(PublishedFolder):
    """A published folder that moves each period's current version to ``root/YYYY-MM`` for readers without manifests.

    The swap takes two directory moves. The path is missing between them, but never holds a mix of versions. Readers
    that use the manifests still find the current version after an interrupted swap. Concurrent jobs for the same
    period are not supported.
    """

    def settle(self, period: str) -> None:
        """Move the current version to its stable path if needed, moving any previous version to ``_superseded``."""
        stable_path = f"{self.root}/{period}"
        if (
            current_path := self.current([period]).folders.get(period, stable_path)
        ) != stable_path:
            if path_exists(self.spark, stable_path):
                move(
                    self.spark,
                    stable_path,
                    scratch_path(self.spark, period, f"{self.root}/_superseded"),
                )
            move(self.spark, current_path, stable_path)

    def _commit(self, version: PublishedVersion, periods: Collection[str]) -> None:
        super()._commit(version, periods)
        for period in sorted(version.run_ids):
            self.settle(period)

    def _folder(self, period: str, manifest: Record) -> str:
        versioned_path = super()._folder(period, manifest)
        return (
            versioned_path
            if path_exists(self.spark, f"{versioned_path}/{CHECKSUMS_FILE}")
            else f"{self.root}/{period}"
        )


def hand_over(facts: PeriodFacts, root: str) -> DataFrame:
    """Publish each period to ``root/YYYY-MM``, overwriting any existing contents, and list its outputs.

    Pending moves from an interrupted handover are completed first. No other period's files are read.
    """
    folder = HandoverFolder(facts.runs.sparkSession, root)
    for period in {
        period for version in folder.pending() for period in version.run_ids
    }:
        folder.settle(period)
    return materialize(list_outputs(publish(facts, folder)))


def list_outputs(snapshot: PublishedSnapshot) -> DataFrame:
    """List each period's outputs with their relative ``path``, ``record_count``, ``files`` and SHA-256 ``file_hashes``.

    The report pack counts as one output, and its commentary lines are excluded from ``record_count``.
    """
    return (
        snapshot.files()
        .groupBy(PERIOD, F.expr("substring_index(output, '/', 1) AS name"))
        .agg(
            F.expr(
                f"sum(IF(output = '{section_path('summary_commentary')}', 0, record_count)) AS record_count"
            ),
            F.expr("sort_array(collect_list(struct(file, sha256))) AS parts"),
        )
        .selectExpr(
            PERIOD,
            "substring_index(name, '.', 1) AS output_name",
            f"concat({PERIOD}, '/', name) AS path",
            *("record_count", "parts.file AS files", "parts.sha256 AS file_hashes"),
        )
    )

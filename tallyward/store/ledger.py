"""The run ledger, which also serves as the store's commit log.

Parquet has no multi-table transactions, so a run writes all its rows under a new ID and appends
its success record last. Readers filter by the ledger, so each run becomes visible atomically.
Run IDs are allocated through a ``CommitLog``, so any number of jobs can refresh one store concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import is_in, literal, switch
from tallyward.keys import PERIOD, checked_period
from tallyward.operators.runs import (
    FAILED,
    RUN_COUNT_COLUMNS,
    RUNNING,
    SUCCESS,
    current_runs,
    successful_runs,
    with_is_current,
    with_row_counts,
)
from tallyward.runtime import create_local_df, utc_now
from tallyward.storage import Record
from tallyward.store.journal import CommitLog, MultiWriterTable

MAX_NOTE_LENGTH = 500

logger = logging.getLogger(__name__)


class RunFailure(NamedTuple):
    reason: str
    notes: str


class RunLedger:
    """An append-only run log, with one record when a run starts and one when it ends."""

    def __init__(self, table: MultiWriterTable) -> None:
        self.table = table
        self._claims = CommitLog(table.spark, f"{table.path}/_run_ids")

    def runs(self) -> DataFrame:
        """Return the latest state of each run, with an ``is_current`` flag."""
        latest_record = F.expr(
            f"max_by(struct(*), run_status != '{RUNNING}') AS record"
        )
        return with_is_current(
            self.table.read().groupBy("run_id").agg(latest_record).select("record.*")
        )

    def successful(self) -> DataFrame:
        return successful_runs(self.table.read())

    def current(self) -> DataFrame:
        """Return the latest successful run for each period."""
        return current_runs(self.table.read())

    def current_run_id(self, period: str) -> int | None:
        return (
            self.successful()
            .filter(F.col(PERIOD) == period)
            .agg(F.max("run_id"))
            .first()[0]
        )

    def record(self, runs_df: DataFrame) -> None:
        self.table.append(
            runs_df.withColumn(
                "notes", F.expr(f"left(notes, {MAX_NOTE_LENGTH})")
            ).coalesce(1)
        )

    def adopt(self, runs_df: DataFrame) -> None:
        """Import runs from an external log, filling missing columns with nulls."""
        self.record(self.table.padded(runs_df))

    def claim(self, count: int) -> range:
        """Allocate the next ``count`` run IDs. They are never reissued, even if this writer does not record them."""
        max_logged_id = (
            self.table.read().agg(F.max("run_id")).first()[0]
            if self.table.exists()
            else None
        )

        def prepare_commit(last_commit: Record | None) -> Record:
            return {
                "last_run_id": max(
                    last_commit["last_run_id"] if last_commit else 0, max_logged_id or 0
                )
                + count
            }

        last_id = self._claims.append(prepare_commit)["last_run_id"]
        return range(last_id - count + 1, last_id + 1)

    def reserve_up_to(self, run_id: int) -> None:
        """Reserve all IDs up to and including ``run_id``, for runs with externally assigned IDs."""
        self._claims.append(
            lambda last: (
                None
                if last and last["last_run_id"] >= run_id
                else {"last_run_id": run_id}
            )
        )

    @contextmanager
    def attempt(
        self, periods: Sequence[str], operator_name: str | None = None
    ) -> Iterator[RunAttempt]:
        """Start one run per period, oldest first. If the block raises, runs still open are recorded as failed."""
        sorted_periods = sorted(set(map(checked_period, periods)))
        attempt = RunAttempt(
            self,
            dict(zip(self.claim(len(sorted_periods)), sorted_periods)),
            operator_name,
        )
        self.record(attempt.records(RUNNING))
        logger.info("Started runs %s", attempt.open_runs)
        try:
            yield attempt
        except BaseException as error:
            attempt.fail(
                dict.fromkeys(
                    attempt.periods, RunFailure("error", _summarize_error(error))
                )
            )
            raise


class RunAttempt:
    """The runs started by one job. ``open_runs`` maps the ID of each unfinished run to its period."""

    def __init__(
        self,
        ledger: RunLedger,
        periods_by_run_id: Mapping[int, str],
        operator_name: str | None,
    ) -> None:
        self.open_runs = dict(periods_by_run_id)
        self._ledger = ledger
        self._run_ids = list(periods_by_run_id)
        self._start = {
            "run_started_at": utc_now(),
            "operator_name": operator_name,
            **dict.fromkeys(RUN_COUNT_COLUMNS, 0),
        }

    @property
    def periods(self) -> list[str]:
        return list(self.open_runs.values())

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the periods with an open run and add the matching ``run_id``."""
        run_id_expr = switch(
            PERIOD, {period: str(run_id) for run_id, period in self.open_runs.items()}
        )
        return df.filter(is_in(PERIOD, self.periods)).selectExpr(
            f"CAST({run_id_expr} AS BIGINT) AS run_id", "*"
        )

    def records(
        self, status: str, details: Mapping[str, Mapping[str, str]] | None = None
    ) -> DataFrame:
        """Build ledger records for all open runs, or only for the periods in ``details``, with those extra columns."""
        common_fields = {
            **self._start,
            "run_status": status,
            "run_finished_at": None if status == RUNNING else utc_now(),
        }
        records = [
            {
                "run_id": run_id,
                PERIOD: period,
                **common_fields,
                **(details[period] if details else {}),
            }
            for run_id, period in self.open_runs.items()
            if details is None or period in details
        ]
        return create_local_df(
            self._ledger.table.spark, records, self._ledger.table.schema
        )

    def fail(self, failures: Mapping[str, RunFailure]) -> None:
        """Mark the runs of the given periods as failed."""
        if failures:
            details = {
                period: failure._asdict() for period, failure in failures.items()
            }
            self._ledger.record(self.records(FAILED, details))
            for period, failure in failures.items():
                logger.warning(
                    "%s failed (%s): %.*s",
                    period,
                    failure.reason,
                    MAX_NOTE_LENGTH,
                    failure.notes,
                )
            self.open_runs = {
                run_id: period
                for run_id, period in self.open_runs.items()
                if period not in failures
            }

    def results(self, outputs: Mapping[str, DataFrame]) -> DataFrame:
        """Build success records for the open runs, with row counts from ``outputs``, without committing them."""
        runs_with_counts = with_row_counts(
            self.records(SUCCESS).drop(*outputs), outputs
        ).collect()
        return create_local_df(
            self._ledger.table.spark,
            (run.asDict() for run in runs_with_counts),
            self._ledger.table.schema,
        )

    def succeed(self, outputs: Mapping[str, DataFrame]) -> None:
        """Commit all open runs as successful, with row counts from ``outputs``. This makes them visible to readers."""
        self.finish(self.results(outputs))

    def finish(self, results_df: DataFrame) -> None:
        """Like ``succeed``, but commit records already built by ``results``."""
        self._ledger.record(
            results_df.withColumn("run_finished_at", F.expr(literal(utc_now())))
        )
        logger.info("Completed runs %s", self.open_runs)
        self.open_runs = {}

    def outcome(self) -> DataFrame:
        """Return the final ledger records for the runs of this attempt."""
        return self._ledger.table.read().filter(
            f"run_status != '{RUNNING}' AND {is_in('run_id', self._run_ids)}"
        )


def _summarize_error(error: BaseException) -> str:
    """Summarize an error for the run notes.

    Python task errors arrive as a full traceback. Keep only the last line, which would otherwise be truncated away.
    """
    if isinstance(error, PythonException):
        return str(error).strip().rpartition("\n")[2]
    return f"{type(error).__name__}: {error}"

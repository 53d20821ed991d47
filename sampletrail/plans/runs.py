"""Scheduled pipeline runs. Every step is idempotent, so an interrupted run can safely be restarted.

Each run ends by running data tests on the loaded and built models and logging the results. With
``stop_on_test_error``, each model is tested before the next is built; errors abort the run, but warnings do not.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from sampletrail.audits.constraints import TESTED, run_model_tests
from sampletrail.functions.periods import DayRange
from sampletrail.models.options import Options
from sampletrail.plans.builds import Scope, build
from sampletrail.plans.graph import StoredModels
from sampletrail.plans.loads import load_lookups, load_raw
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Warehouse
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOTS_TABLE
from sampletrail.session import run_concurrently
from sampletrail.sources.files import HadoopDirectory
from sampletrail.sources.systems import ExtraColumns, Source

log = logging.getLogger(__name__)

DAILY_TABLES = (SNAPSHOTS_TABLE, SHIPMENTS_TABLE)

# Models that are tested but never persisted, derived from the raw layer or from a published table.
_RAW_DEPENDENT_MODELS = ("stage_shipments", "product_name_map")
_DEPENDENT_MODELS_BY_TABLE = {"creator_name_map": ("creator_name_resolve",)}


class DataTestError(RuntimeError):
    """Raised when a model violates a constraint."""


class StepFailed(RuntimeError):
    """Raised when a run fails at ``step``. Later steps are not executed."""

    def __init__(self, step: str, log_dir: str) -> None:
        super().__init__(f"the step {step!r} failed; see {log_dir}")
        self.step = step


class RunLog:
    """Log a run to a directory under ``<warehouse>/logs``, with one JSON file for the parameters and one per step."""

    def __init__(self, warehouse: Warehouse, run: str, **parameters: Any) -> None:
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{run}-{uuid.uuid4().hex[:8]}"
        self.folder = HadoopDirectory(
            warehouse.spark, f"{warehouse.root}/logs/{run_id}"
        )
        self.entries: list[dict[str, Any]] = []
        self._record(
            {"step": "start", "status": "ok", "run": run, "parameters": parameters}
        )

    @property
    def tests(self) -> list[dict[str, Any]]:
        """Results of the data tests run so far."""
        return [result for entry in self.entries for result in entry.get("tests", ())]

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, Any]]:
        """Log the status and duration of the enclosed block, plus any fields it adds to the yielded entry."""
        entry = {"step": name, "status": "failed"}
        start_time = time.monotonic()
        try:
            yield entry
            entry["status"] = "ok"
        except Exception as error:
            entry["error"] = f"{type(error).__name__}: {error}"
            raise StepFailed(name, self.folder.path) from error
        finally:
            self._record(entry | {"seconds": round(time.monotonic() - start_time, 3)})

    def _record(self, entry: dict[str, Any]) -> None:
        self.folder.create_json(f"{len(self.entries):02d}-{entry['step']}.json", entry)
        self.entries.append(entry)
        log.info("%s: %s", entry["step"], entry["status"])


def run_full_rebuild(
    warehouse: Warehouse,
    source: Source,
    chunk_days: int = 30,
    options: Options = Options(),
    stop_on_test_error: bool = False,
) -> RunLog:
    """Run the weekly full refresh: reload all sources and rebuild every table, picking up edits to old shipments."""
    settings = {"chunk_days": chunk_days, "stop_on_test_error": stop_on_test_error}
    run = RunLog(warehouse, "full_rebuild", **settings, **asdict(options))
    with run.step("load_raw") as entry:
        load_tasks = partial(
            load_raw, warehouse, source, chunk_days=chunk_days
        ), partial(load_lookups, warehouse, source)
        entry["loads"] = [
            asdict(report)
            for reports in run_concurrently(warehouse.spark, *load_tasks)
            for report in reports
        ]
    scope = Scope(full_refresh=True)
    return _build_and_test(
        run,
        warehouse,
        scope,
        PUBLISHED_TABLES,
        options,
        _RAW_DEPENDENT_MODELS,
        stop_on_test_error,
    )


def run_daily(
    warehouse: Warehouse,
    source: Source,
    as_of: date,
    days: int = 7,
    months: str | Sequence[str] = (),
    options: Options = Options(),
    tables: Sequence[str] = DAILY_TABLES,
    extra_columns: ExtraColumns | None = None,
    stop_on_test_error: bool = False,
) -> RunLog:
    """Run the daily update: reload ``tables``, including any ``extra_columns``, then update every published table.

    Snapshots are reloaded only for the lookback window; other tables are reloaded in full. The load and the build
    use the same window, since otherwise loaded dates could be silently missing from the marts.
    """
    scope = Scope(as_of, days, months)
    source = source.with_columns(extra_columns or {})
    settings = {
        "tables": list(tables),
        "extra_columns": extra_columns,
        "stop_on_test_error": stop_on_test_error,
    }
    run = RunLog(warehouse, "daily", **asdict(scope), **settings, **asdict(options))
    with run.step("load_raw") as entry:
        reports = load_raw(warehouse, source, tables, DayRange.trailing(as_of, days))
        entry["loads"] = [asdict(report) for report in reports]
    return _build_and_test(
        run,
        warehouse,
        scope,
        PUBLISHED_TABLES,
        options,
        _RAW_DEPENDENT_MODELS,
        stop_on_test_error,
    )


def run_build(
    warehouse: Warehouse,
    scope: Scope = Scope(),
    tables: Sequence[str] = PUBLISHED_TABLES,
    options: Options = Options(),
    stop_on_test_error: bool = False,
) -> RunLog:
    """Build some or all published tables from the existing raw layer without reloading it."""
    if unknown_tables := [name for name in tables if name not in PUBLISHED_TABLES]:
        raise ValueError(
            f"unknown tables {unknown_tables}; choose from {list(PUBLISHED_TABLES)}"
        )
    settings = {"tables": tables, "stop_on_test_error": stop_on_test_error}
    run = RunLog(warehouse, "build", **asdict(scope), **settings, **asdict(options))
    return _build_and_test(
        run, warehouse, scope, tables, options, (), stop_on_test_error
    )


def _build_and_test(
    run: RunLog,
    warehouse: Warehouse,
    scope: Scope,
    tables: Sequence[str],
    options: Options,
    loaded_models: Sequence[str],
    stop_on_test_error: bool,
) -> RunLog:
    warehouse.remember(options)
    models = StoredModels(warehouse, options)
    untested_models = set(loaded_models)

    def run_pending_tests() -> None:
        if untested_models.isdisjoint(TESTED):
            return
        with run.step("data_tests") as entry:
            entry["tests"] = [
                result.asDict()
                for result in run_model_tests(models, untested_models).collect()
            ]
            failed_tests = [result for result in entry["tests"] if result["failures"]]
            for result in failed_tests:
                log.warning(
                    "%(status)s: %(test_name)s on %(model)s.%(column_name)s: %(failures)d failures",
                    result,
                )
            if stop_on_test_error and (
                failed_models := {
                    result["model"]
                    for result in failed_tests
                    if result["status"] == "error"
                }
            ):
                raise DataTestError(f"data tests failed on {sorted(failed_models)}")
        untested_models.clear()

    for name in PUBLISHED_TABLES:
        if name in tables:
            if stop_on_test_error:
                run_pending_tests()
            with run.step(name) as entry:
                entry["version"] = (
                    build(warehouse, name, models, scope).current().number
                )
            untested_models.update([name, *_DEPENDENT_MODELS_BY_TABLE.get(name, ())])
    run_pending_tests()
    return run

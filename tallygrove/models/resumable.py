"""Resumable grid search that persists each result, so a restart only runs the missing fits."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, to_json, xxhash64
from pyspark.sql.types import AtomicType

from tallygrove.models.ensembles import Settings
from tallygrove.models.tuning import (
    CrossValidation,
    FoldFit,
    get_constant_params,
    get_settings_schema,
)
from tallygrove.session import materialize, create_small_dataframe
from tallygrove.sources.incremental import IncrementalTable


class SearchChangedError(ValueError):
    """Raised when stored results come from a different input, grid or validation config."""


def resume_grid_search(
    records: DataFrame,
    cv: CrossValidation,
    grid: Sequence[Settings],
    path: str,
    folds: Iterable[int] | None = None,
) -> DataFrame:
    """Start or resume the grid search stored at `path` and return all results so far.

    Returns one row per candidate and fold: the tuned hyperparameters, `fold`, `n_fit`,
    `n_held_out`, `run_no` (a sequence number for runs that wrote results) and the metric.
    Pass `folds` to limit this run to a subset of folds and complete the search incrementally.
    """
    spark = records.sparkSession
    records = materialize(records)
    schema = (
        f"{get_settings_schema(grid[0])}, fold int, n_fit bigint, n_held_out bigint, run_no int, "
        f"{cv.metric} double, fingerprint string"
    )
    table = IncrementalTable(spark, path, schema)

    # Safe to collect: at most one row per candidate and fold.
    stored_rows = table.read().collect()
    for row_hash in _row_hashes(records, ["line_id", *cv.spec.names]):
        fingerprint = _compute_search_fingerprint(records, row_hash, cv, grid)
        if all(row["fingerprint"] == fingerprint for row in stored_rows):
            break
    else:
        raise SearchChangedError(
            f"the input or the grid has changed since {path} was started"
        )
    n_settings = len(fields(grid[0]))
    completed = {(row[:n_settings], row["fold"]) for row in stored_rows}
    run_no = max((row["run_no"] for row in stored_rows), default=0) + 1

    def save_results(fit: FoldFit) -> None:
        rows = [
            (
                *astuple(r.candidate),
                r.fold,
                r.n_fit,
                r.n_held_out,
                run_no,
                r.value,
                fingerprint,
            )
            for r in cv.evaluate([fit])
        ]
        table.apply(uuid.uuid4().hex, create_small_dataframe(spark, rows, schema))

    pending_by_fold = {
        fold: [
            candidate
            for candidate in grid
            if (astuple(candidate), fold) not in completed
        ]
        for fold in (range(cv.n_folds) if folds is None else folds)
    }
    cv.fit_folds(records, pending_by_fold, save_results)
    return table.read().drop("fingerprint", *get_constant_params(grid))


def _row_hashes(records: DataFrame, columns: Sequence[str]) -> Iterator[Column]:
    """Yield the row hash expressions that a stored search may have used, fastest first.

    JSON serialization is slow, but it supports all data types and earlier versions always used it.
    """
    if all(
        isinstance(field.dataType, AtomicType)
        for field in records.select(*columns).schema
    ):
        # xxhash64 skips nulls, so include null indicators to capture their positions.
        yield xxhash64(*columns, *map(isnull, columns))
    yield xxhash64(to_json(struct(*columns)))


def _compute_search_fingerprint(
    records: DataFrame, row_hash: Column, cv: CrossValidation, grid: Sequence[Settings]
) -> str:
    """Hash all inputs that affect the results, ignoring row order and parallelism."""
    count, checksum = records.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    settings = [repr(replace(cv, parallelism=1)), *sorted(set(map(repr, grid)))]
    return hashlib.sha256(repr([count, checksum, *settings]).encode()).hexdigest()

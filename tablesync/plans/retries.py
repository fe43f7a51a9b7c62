"""The chain from files to both stores, with steps that are tried again when they fail.

Every step changes its table in one commit or not at all, so a failed attempt leaves nothing
to clean up. The two appends name the run and the step. If an attempt fails after its rows
were published, the next one finds them there and adds nothing.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import dialects
from tablesync.operators.landing import broken_rules
from tablesync.schemas import STAFF_COLUMNS, STAFF_SCHEMA, nullable_copy
from tablesync.sinks.keyed import sync_rules_table, upsert_by_key
from tablesync.sinks.tables import Write, append_rows, empty_table, last_step, read_rows, table_exists, write_together
from tablesync.sources.files import read_text_lines

log = logging.getLogger(__name__)

#: Seconds before a failed step is tried again.
WAIT = 120.0
ATTEMPTS = 2


def run_with_retries(
    spark: SparkSession,
    steps: Sequence[tuple[str, Callable[[], object]]],
    run_log: str,
    wait: float = WAIT,
    attempts: int = ATTEMPTS,
) -> bool:
    """Run ``steps``, each a table and what is done to it, in order; False if one fails in every attempt.

    ``run_log`` gets a row for each attempt: ``step`` from 1, ``attempt`` from 1, ``status``
    ('done' or 'failed') and ``table_rows``, the rows of the step's table afterwards.
    """
    for number, (table, action) in enumerate(steps, 1):
        for attempt in range(1, attempts + 1):
            if attempt > 1:
                time.sleep(wait)
            try:
                action()
                status = "done"
            except Exception as error:  # whatever it was, the next attempt starts from the same tables
                status = "failed"
                log.warning("step %d, attempt %d failed: %s", number, attempt, str(error).partition("\n")[0][:300])
            rows = read_rows(spark, table).count() if table_exists(spark, table) else 0
            entry = spark.createDataFrame([(number, attempt, status, rows)], "step int, attempt int, status string, table_rows long")
            append_rows(entry, run_log)
            if status == "done":
                break
        else:
            return False
    return True


def full_run_with_retries(
    spark: SparkSession,
    pattern: str,
    landing: str,
    copy: str,
    keyed_store: str,
    sql_store: str,
    run_log: str,
    run: str,
    wait: float = WAIT,
    inspect: Callable[[int, DataFrame], DataFrame] = lambda step, rows: rows,
) -> bool:
    """Files → landing table → fresh copy of its clean rows → both stores, every row exactly once.

    ``run`` names the run; calling this again with the same name adds no row a second time. The
    copy only gets rows that meet the rules of both stores. ``inspect`` is given each step's
    rows before they are written, and may check or refuse them.
    """

    def once(step: int, rows: Callable[[], DataFrame], table: str, mode: str) -> Callable[[], None]:
        def write() -> None:
            if last_step(spark, table, run) < step:
                write_together(spark, [Write(inspect(step, rows()), table, mode)], run, step)

        return write

    def loaded() -> DataFrame:
        return dialects.parse_lines_lenient(read_text_lines(spark, pattern), keep_columns=[])

    def clean() -> DataFrame:
        return read_rows(spark, landing).select(*STAFF_COLUMNS).where(F.size(broken_rules()) == 0)

    def copied(step: int) -> DataFrame:
        return inspect(step, read_rows(spark, copy).select(*STAFF_COLUMNS))

    steps = [
        (landing, once(1, loaded, landing, "append")),
        (copy, once(2, lambda: empty_table(spark, read_rows(spark, landing).schema), copy, "overwrite")),
        (copy, once(3, clean, copy, "append")),
        (keyed_store, lambda: upsert_by_key(spark, copied(4), keyed_store)),
        (sql_store, lambda: sync_rules_table(spark, copied(5), sql_store, nullable_copy(STAFF_SCHEMA))),
    ]
    return run_with_retries(spark, steps, run_log, wait)

"""Store maintenance: incremental updates, backfills, publishing and retention."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopclock.analytics.feed_health import collected_date
from stopclock.functions.clock import timestamp_ntz_literal
from stopclock.jobs import marts
from stopclock.modes import MODES, Mode, RawLogs
from stopclock.operators.headways import compute_headways_from_logs
from stopclock.operators.relational import union_all
from stopclock.plans import inputs
from stopclock.session import run_concurrently
from stopclock.sources.scratch import materialize, new_scratch_path
from stopclock.sources.store import EXPORTED_MARTS, Store

# Incremental queries replay a run at each of these times, followed by a final run over the full logs.
EARLIER_RUNS = (datetime(2024, 3, 1, 8), datetime(2024, 3, 6, 17))
# Replayed worker run times, and the runs during which the export folder is unavailable.
WORKER_RUN_TIMES = tuple(datetime(2024, 3, 13, hour) for hour in (6, 8, 10))
EXPORT_OUTAGES = WORKER_RUN_TIMES[1:2]


def on_time_incremental(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = EARLIER_RUNS
) -> DataFrame:
    """Return the on-time mart after several incremental runs, each loading only rows past the high-water mark."""
    return _replay_on_time_runs(
        inputs.create_empty_store(spark), inputs.read_logs(spark, folder), run_times
    )


def _is_collected_by(cutoff: datetime) -> Column:
    return col("collected_at") <= timestamp_ntz_literal(cutoff)


def _replay_on_time_runs(
    store: Store, logs: RawLogs, run_times: Sequence[datetime]
) -> DataFrame:
    for run_time in run_times:
        marts.update_on_time(store, logs.where(_is_collected_by(run_time)))
    return marts.update_on_time(store, logs)


def _table_and_date_columns(mode: Mode) -> list[Column]:
    return [lit(mode.raw_table).alias("table_name"), collected_date()]

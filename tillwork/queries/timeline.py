"""Time-ordered visit and purchase queries: timed funnel, abandoned visits and category history."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs.timeline import build_purchase_history, build_timed_funnel
from tillwork.plans.scratch import new_scratch_path
from tillwork.sources.tables import read_table, table_path
from tillwork.streaming.abandoned import stream_abandoned_visits
from tillwork.streaming.replay import replay_by_day

_TIMED = """used AS (
    SELECT * FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('view', 'click', 'purchase')
), seen AS (SELECT *, row_number() OVER () AS visit_no FROM used WHERE event_type <> 'purchase'),
bought AS (SELECT * FROM used WHERE event_type = 'purchase')"""


def timed_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each visit matched to the user's next purchase, with time to conversion."""
    output_dir = new_scratch_path(spark, "timed-funnel")
    return build_timed_funnel(spark, table_path(data_dir, "events"), output_dir)


TIMED_FUNNEL_JOB_SQL = f"""
WITH {_TIMED}
SELECT seen.event_id, seen.user_id, seen.event_type, bought.event_id AS purchase_id,
       bought.value AS purchase_value, epoch_us(bought.ts) - epoch_us(seen.ts) AS wait_micros
FROM seen JOIN bought ON bought.user_id = seen.user_id AND bought.ts > seen.ts
QUALIFY row_number() OVER (
    PARTITION BY visit_no ORDER BY bought.ts, bought.event_id, bought.value NULLS LAST
) = 1
"""


def abandoned_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events as a stream and return visits with no purchase in the next 24 hours."""
    input_dir, output_dir = (
        new_scratch_path(spark, name) for name in ("feed", "abandoned")
    )
    for _ in replay_by_day(read_table(spark, data_dir, "events"), "ts", input_dir):
        abandoned_visits = stream_abandoned_visits(spark, input_dir, output_dir)
    return abandoned_visits


ABANDONED_VISITS_STREAM_SQL = f"""
WITH {_TIMED}
SELECT event_id, user_id, event_type, ts::DATE AS visit_day FROM seen
WHERE ts + INTERVAL 24 HOUR < (SELECT max(ts) FROM used)
  AND NOT EXISTS (SELECT 1 FROM bought WHERE bought.user_id = seen.user_id
                  AND bought.ts > seen.ts AND bought.ts <= seen.ts + INTERVAL 24 HOUR)
"""


def purchase_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's purchase category history with validity ranges (SCD Type 2)."""
    output_dir = new_scratch_path(spark, "purchase-history")
    return build_purchase_history(spark, table_path(data_dir, "purchases"), output_dir)


PURCHASE_HISTORY_JOB_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq)
            - row_number() OVER (PARTITION BY user_id, category ORDER BY seq) AS run
    FROM purchases WHERE user_id IS NOT NULL
)
SELECT user_id, row_number() OVER versions AS version_no, category, min(seq) AS valid_from,
       lead(min(seq)) OVER versions AS valid_to, count(*) AS purchase_count
FROM runs GROUP BY user_id, category, run
WINDOW versions AS (PARTITION BY user_id ORDER BY min(seq))
"""

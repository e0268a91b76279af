"""Traffic source and purchase category queries: conversion, attribution, reach and projections."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs.training import train_propensity_model
from tillwork.models.attribution import removal_effects
from tillwork.models.category_mix import project_category_shares
from tillwork.operators import sketches, traffic
from tillwork.plans.scratch import new_scratch_path
from tillwork.queries.sql_parts import BUYERS, FUNNEL_COUNTS
from tillwork.sources.tables import read_table, read_tables


def source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit and visitor conversion rates per traffic source."""
    return traffic.source_conversion(
        *read_tables(spark, data_dir, "visits", "purchases")
    )


SOURCE_CONVERSION_SQL = f"""
WITH {BUYERS}
SELECT *, funnel_visits / visit_count AS visit_rate, buyers / nullif(visitors, 0) AS buyer_rate
FROM (SELECT coalesce(source, '') AS source, count(*) AS visit_count,
             count(category) AS funnel_visits, count(DISTINCT user_id) AS visitors,
             count(DISTINCT user_id) FILTER (category IS NOT NULL) AS buyers
      FROM visits LEFT JOIN buyers USING (user_id) GROUP BY 1)
"""


def funnel_source_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic sources by buyer count within each purchase category."""
    return traffic.source_category_mix(
        *read_tables(spark, data_dir, "visits", "purchases")
    )


FUNNEL_SOURCE_CATEGORY_MIX_SQL = f"""
WITH {FUNNEL_COUNTS}
SELECT category, source, visit_count, buyers,
       visit_count / sum(visit_count) OVER (PARTITION BY category) AS category_share,
       row_number() OVER ranking::INT AS place
FROM funnel_counts
WINDOW ranking AS (PARTITION BY category ORDER BY buyers DESC, visit_count DESC, source)
"""


def funnel_user_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each user is included in or excluded from the funnel."""
    return traffic.reconcile_users(*read_tables(spark, data_dir, "visits", "purchases"))


FUNNEL_USER_RECONCILIATION_SQL = """
WITH visited AS (
    SELECT user_id, count(*) AS visit_rows FROM visits GROUP BY 1
), bought AS (
    SELECT user_id, count(*) AS purchase_rows, arg_max_null(category, seq) AS category,
           count(*) FILTER (category <> '') AS usable_rows
    FROM purchases GROUP BY 1
)
SELECT user_id, coalesce(visit_rows, 0) AS visit_count,
       coalesce(purchase_rows, 0) AS purchase_count, category,
       CASE WHEN visit_rows IS NULL THEN 'no_visit' WHEN purchase_rows IS NULL THEN 'no_purchase'
            WHEN category <> '' THEN 'in_funnel' WHEN usable_rows > 0 THEN 'erased'
            ELSE 'no_category' END AS status
FROM visited FULL JOIN bought USING (user_id) WHERE user_id IS NOT NULL
"""


def buyer_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first-touch, last-touch and most frequent traffic source."""
    return traffic.buyer_sources(*read_tables(spark, data_dir, "visits", "purchases"))


BUYER_SOURCE_PROFILE_SQL = f"""
WITH {BUYERS}, counted AS (
    SELECT seq, user_id, category, coalesce(source, '') AS channel,
           count(*) OVER (PARTITION BY user_id, coalesce(source, '')) AS uses
    FROM visits JOIN buyers USING (user_id)
)
SELECT user_id, category, count(*) AS visit_count, arg_min(channel, seq) AS first_source,
       arg_max(channel, seq) AS last_source, first(channel ORDER BY uses DESC, seq) AS top_source,
       max(uses) AS top_source_visits
FROM counted GROUP BY 1, 2
"""


def category_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase category transitions that a last-value lookup discards."""
    return traffic.category_overwrites(read_table(spark, data_dir, "purchases"))


CATEGORY_OVERWRITES_SQL = """
WITH steps AS (
    SELECT user_id, coalesce(category, '') AS new_category,
           lag(new_category) OVER (PARTITION BY user_id ORDER BY seq) AS old_category
    FROM purchases WHERE user_id IS NOT NULL
)
SELECT old_category, new_category, count(*) AS overwrites, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY old_category) AS old_share
FROM steps WHERE old_category IS NOT NULL GROUP BY 1, 2
"""


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor and buyer counts per traffic source."""
    return sketches.source_reach(*read_tables(spark, data_dir, "visits", "purchases"))


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as bots or shared terminals, with at least 0.1% of all visits."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "visits"))


def category_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each category's share of buyers over their next twelve purchases."""
    return project_category_shares(read_table(spark, data_dir, "purchases"))


CATEGORY_SHARE_PROJECTION_SQL = """
WITH RECURSIVE steps AS (
    SELECT category AS origin, lead(category) OVER (PARTITION BY user_id ORDER BY seq) AS target
    FROM purchases WHERE user_id IS NOT NULL AND category <> ''
), moves AS (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM steps WHERE target IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT origin, origin, (count(target) = 0)::DOUBLE FROM steps GROUP BY 1
), shares(step, category, buyer_share) AS (
    SELECT 0, origin, count(*) FILTER (target IS NULL)
                      / (SELECT count(*) FROM steps WHERE target IS NULL)
    FROM steps GROUP BY origin
    UNION ALL
    SELECT step + 1, target, sum(buyer_share * chance)
    FROM shares JOIN moves ON origin = category WHERE step < 12 GROUP BY 1, 2
)
SELECT * FROM shares
"""


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversion probability retained when each source is removed."""
    return removal_effects(*read_tables(spark, data_dir, "visits", "purchases"))


SOURCE_REMOVAL_EFFECT_SQL = f"""
WITH RECURSIVE {BUYERS}, paths AS (
    SELECT '>' || coalesce(source, '') AS state, row_number() OVER path AS place,
           coalesce(lead(state) OVER path, if(category IS NULL, 'lost', 'bought')) AS next_state
    FROM visits LEFT JOIN buyers USING (user_id) WHERE user_id IS NOT NULL
    WINDOW path AS (PARTITION BY user_id ORDER BY seq)
), moves AS (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM (SELECT state AS origin, next_state AS target FROM paths
          UNION ALL SELECT 'start', state FROM paths WHERE place = 1)
    GROUP BY 1, 2
), walks(step, removed, state, mass) AS (
    SELECT DISTINCT 0, origin, 'start', 1::DOUBLE FROM moves
    UNION ALL
    SELECT step + 1, removed, target, sum(mass * chance)
    FROM walks JOIN moves ON origin = state WHERE step < 30 AND target <> removed GROUP BY 1, 2, 3
), chances AS (
    SELECT removed, coalesce(sum(mass) FILTER (state = 'bought'), 0) AS chance_without,
           max(chance_without) FILTER (removed = 'start') OVER () AS base_chance
    FROM walks GROUP BY 1
)
SELECT removed[2:] AS source, base_chance, chance_without,
       chance_without / nullif(base_chance, 0) AS kept_share
FROM chances WHERE removed <> 'start'
"""


def buyer_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on traffic sources and score each visitor's purchase propensity."""
    visits, purchases = read_tables(spark, data_dir, "visits", "purchases")
    return train_propensity_model(
        visits, purchases, new_scratch_path(spark, "propensity")
    )

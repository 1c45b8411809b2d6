"""Jobs over the analytics hit table (``hit_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_date
from tidepool.operators import as_of, classifier, graph, hit_log
from tidepool.session import run_folder, table
from tidepool.streaming import restatement

# Pages of the site itself; a referrer with this prefix is an internal page move.
SITE_PREFIX = "https://www.shop.example.org/"
DAILY_FIGURES = ("day", "published_on", "revision", "n_hits", "n_visitors", "revenue_cents")


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hit_log")


def hit_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hit."""
    return hit_log.unique_hits(_hits(spark, folder))


def duplicate_hit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hits stored more than once."""
    return hit_log.duplicate_hits(_hits(spark, folder))


def hits_by_type_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily hits, distinct visitors and revenue in cents per normalised event type."""
    return hit_log.hits_by_type_day(_hits(spark, folder))


def daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily hits, distinct visitors and distinct logged-in accounts."""
    return hit_log.daily_visitors(_hits(spark, folder))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct visitors per day."""
    return hit_log.approx_daily_visitors(_hits(spark, folder))


def bounce_rate_by_entry_title(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, bounces and bounce rate per entry page title."""
    return hit_log.bounce_rate_by_entry_title(_hits(spark, folder))


def entry_second_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How sessions move from their entry title to their second title, with shares."""
    return hit_log.entry_second_transitions(_hits(spark, folder))


def top_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent exit URLs per day."""
    return hit_log.top_exit_pages(_hits(spark, folder))


def revenue_by_country_device(spark: SparkSession, folder: str) -> DataFrame:
    """Goal hits, revenue in cents and mean revenue per country and device."""
    return hit_log.revenue_by_country_device(_hits(spark, folder))


def arrival_lateness_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: hits, late arrivals, arrivals on a later day, worst delay."""
    return hit_log.arrival_lateness_by_day(_hits(spark, folder))


def index_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The seven search-index fields of every hit row."""
    return hit_log.index_projection(_hits(spark, folder))


def row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit row as one JSON document of all its columns."""
    return hit_log.row_to_json(_hits(spark, folder))


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most visited URLs with their hit counts."""
    return hit_log.approx_top_pages(_hits(spark, folder))


def page_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Internal page-to-page moves counted from each hit's referrer."""
    return hit_log.internal_moves(_hits(spark, folder), SITE_PREFIX)


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of site pages over internal page moves weighted by their counts."""
    moves = hit_log.internal_moves(_hits(spark, folder), SITE_PREFIX)
    return graph.page_rank(moves, src="referrer_url", dst="event_url", weight="n_moves")


def visitor_identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor ids grouped into persons through shared login accounts."""
    links = _hits(spark, folder).select("visitor_id", "user_id")
    comps = graph.connected_components(links, "visitor_id", "user_id")
    return comps.select("visitor_id", F.col("label").alias("person_id"),
                        F.col("size").alias("n_visitors"))


def goal_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Goals and revenue per outside site that last brought the visitor."""
    return as_of.goal_sources(_hits(spark, folder))


def daily_figures_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """All published revisions of the daily figures: the history in one run, then the latest night."""
    root = run_folder(spark, "daily_figures")
    hits, figures = _hits(spark, folder), f"daily_figures_{root.rpartition('-')[2]}"
    nights = hits.select(utc_date("ingested_at").alias("night")).distinct().orderBy(F.desc("night")).limit(2)
    for row in reversed(nights.collect()):
        restatement.publish(spark, hits, figures, row.night, f"{root}/figures")
    if not spark.catalog.tableExists(figures):
        return restatement.revisions(hits).select(*DAILY_FIGURES)
    return spark.table(figures).select(*DAILY_FIGURES)


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel: visitors viewing a page, then searching, then reaching a goal."""
    return hit_log.funnel_conversion(_hits(spark, folder))


def returning_visitor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of visitors seen on an earlier day."""
    return hit_log.returning_visitor_share(_hits(spark, folder))


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly first-visit cohorts and their share active in each later week."""
    return hit_log.weekly_retention_cohorts(_hits(spark, folder))


def bounce_classifier(spark: SparkSession, folder: str, holdout_mod: int = 5) -> DataFrame:
    """Bounce probability of held-out entry hits (hit_id divisible by ``holdout_mod``).

    The model is trained on the other entry hits; held-out labels are never read.
    """
    entries = hit_log.unique_hits(_hits(spark, folder).where(F.col("is_entry")))
    held_out = (F.col("hit_id") % holdout_mod) == 0
    train = entries.where(~held_out)
    test = entries.where(held_out).drop("is_bounce", "session_entry_title",
                                        "session_second_title", "is_exit")
    return classifier.score_bounces(train, test, SITE_PREFIX)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# jobs above return; the test suite compares each job with its statement.

UNIQUE_HITS_SQL = "SELECT DISTINCT * FROM hit_log"

DUPLICATE_HITS_SQL = """
SELECT hit_id, count(*) AS n_copies, any_value(visitor_id) AS visitor_id,
       any_value(ingested_at) AS ingested_at
FROM hit_log GROUP BY hit_id HAVING count(*) > 1
"""

HITS_BY_TYPE_DAY_SQL = """
WITH h AS (SELECT DISTINCT hit_id, visitor_id, server_time, event_type__label, revenue FROM hit_log)
SELECT CAST(server_time AS DATE) AS day,
       lower(regexp_replace(event_type__label, '^\\s+|\\s+$', '', 'g')) AS event_type,
       count(*) AS n_hits, count(DISTINCT visitor_id) AS n_visitors,
       CAST(coalesce(sum(CAST(round(revenue * 100) AS BIGINT)), 0) AS BIGINT) AS revenue_cents
FROM h GROUP BY 1, 2
"""

DAILY_VISITORS_SQL = """
WITH h AS (SELECT DISTINCT hit_id, visitor_id, user_id, server_time FROM hit_log)
SELECT CAST(server_time AS DATE) AS day, count(*) AS n_hits,
       count(DISTINCT visitor_id) AS n_visitors, count(DISTINCT user_id) AS n_accounts
FROM h GROUP BY 1
"""

BOUNCE_RATE_BY_ENTRY_TITLE_SQL = """
WITH h AS (SELECT DISTINCT hit_id, session_entry_title, is_bounce FROM hit_log WHERE is_entry)
SELECT session_entry_title, count(*) AS n_sessions,
       count(*) FILTER (WHERE is_bounce) AS n_bounces,
       count(*) FILTER (WHERE is_bounce) / count(*) AS bounce_rate
FROM h GROUP BY 1
"""

ENTRY_SECOND_TRANSITIONS_SQL = """
WITH h AS (SELECT DISTINCT hit_id, session_entry_title, session_second_title
           FROM hit_log WHERE is_entry AND NOT is_bounce),
p AS (SELECT session_entry_title, session_second_title, count(*) AS n_sessions FROM h GROUP BY 1, 2)
SELECT *, n_sessions / sum(n_sessions) OVER (PARTITION BY session_entry_title) AS share FROM p
"""

TOP_EXIT_PAGES_SQL = """
WITH h AS (SELECT DISTINCT hit_id, server_time, event_url FROM hit_log WHERE is_exit),
c AS (SELECT CAST(server_time AS DATE) AS day, event_url, count(*) AS n_exits FROM h GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_exits DESC, event_url) AS INTEGER)
      AS rank FROM c)
SELECT day, rank, event_url, n_exits FROM r WHERE rank <= 10
"""

REVENUE_BY_COUNTRY_DEVICE_SQL = """
WITH h AS (SELECT DISTINCT hit_id, country, device, revenue FROM hit_log WHERE revenue IS NOT NULL)
SELECT country, device, count(*) AS n_paid,
       sum(CAST(round(revenue * 100) AS BIGINT)) AS revenue_cents, avg(revenue) AS avg_revenue
FROM h GROUP BY 1, 2
"""

ARRIVAL_LATENESS_BY_DAY_SQL = """
WITH h AS (SELECT DISTINCT hit_id, server_time, ingested_at,
                  (epoch_us(ingested_at) - epoch_us(server_time)) / 1e6 AS delay_s FROM hit_log)
SELECT CAST(server_time AS DATE) AS day, count(*) AS n_hits,
       count(*) FILTER (WHERE delay_s > 3600) AS n_late,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(server_time AS DATE)) AS n_after_day,
       max(delay_s) AS max_delay_s
FROM h GROUP BY 1
"""

INDEX_PROJECTION_SQL = """
SELECT session_entry_title, session_second_title, is_bounce, is_exit, is_entry,
       event_type__label, event_url FROM hit_log
"""

TOP_PAGES_SQL = """
WITH h AS (SELECT DISTINCT hit_id, event_url FROM hit_log)
SELECT event_url, count(*) AS approx_hits FROM h GROUP BY 1
ORDER BY approx_hits DESC, event_url LIMIT 20
"""

PAGE_TRANSITIONS_SQL = """
WITH h AS (SELECT DISTINCT hit_id, referrer_url, event_url FROM hit_log)
SELECT referrer_url, event_url, count(*) AS n_moves FROM h
WHERE starts_with(referrer_url, 'https://www.shop.example.org/') GROUP BY 1, 2
"""

FUNNEL_CONVERSION_SQL = """
WITH h AS (SELECT DISTINCT hit_id, visitor_id, server_time, CAST(server_time AS DATE) AS day,
                  lower(regexp_replace(event_type__label, '^\\s+|\\s+$', '', 'g')) AS t FROM hit_log),
s1 AS (SELECT visitor_id, day, min((server_time, hit_id)) AS k FROM h WHERE t = 'pageview' GROUP BY 1, 2),
s2 AS (SELECT h.visitor_id, h.day, min((h.server_time, h.hit_id)) AS k FROM h JOIN s1 USING (visitor_id, day)
       WHERE h.t = 'search' AND (h.server_time, h.hit_id) > s1.k GROUP BY 1, 2),
s3 AS (SELECT DISTINCT h.visitor_id, h.day FROM h JOIN s2 USING (visitor_id, day)
       WHERE h.t = 'goal' AND (h.server_time, h.hit_id) > s2.k),
v AS (SELECT day, count(DISTINCT visitor_id) AS n_visitors FROM h GROUP BY 1)
SELECT v.day, v.n_visitors,
       (SELECT count(*) FROM s1 WHERE s1.day = v.day) AS n_step1,
       (SELECT count(*) FROM s2 WHERE s2.day = v.day) AS n_step2,
       (SELECT count(*) FROM s3 WHERE s3.day = v.day) AS n_step3,
       CASE WHEN (SELECT count(*) FROM s1 WHERE s1.day = v.day) > 0
            THEN (SELECT count(*) FROM s3 WHERE s3.day = v.day)
                 / (SELECT count(*) FROM s1 WHERE s1.day = v.day) END AS conversion
FROM v
"""

GOAL_SOURCES_SQL = """
WITH h AS (SELECT DISTINCT hit_id, visitor_id, server_time, revenue,
                  lower(regexp_replace(event_type__label, '^\\s+|\\s+$', '', 'g')) AS event_type,
                  lower(regexp_extract(referrer_url, '://([^/?#]*)', 1)) AS host FROM hit_log),
s AS (SELECT *, CASE WHEN host NOT IN ('', 'www.shop.example.org') THEN host END AS own FROM h),
c AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY visitor_id ORDER BY server_time, hit_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source FROM s)
SELECT source, count(*) AS n_goals, count(DISTINCT visitor_id) AS n_visitors,
       CAST(coalesce(sum(CAST(round(revenue * 100) AS BIGINT)), 0) AS BIGINT) AS revenue_cents
FROM c WHERE event_type = 'goal' GROUP BY 1
"""

DAILY_FIGURES_SQL = """
WITH h AS (SELECT DISTINCT hit_id, visitor_id, revenue, CAST(server_time AS DATE) AS day,
                  CAST(ingested_at AS DATE) AS arrived FROM hit_log),
p AS (SELECT DISTINCT day, arrived AS published_on FROM h)
SELECT day, published_on, CAST(row_number() OVER (PARTITION BY day ORDER BY published_on) AS INTEGER) AS revision,
       count(*) AS n_hits, count(DISTINCT visitor_id) AS n_visitors,
       CAST(coalesce(sum(CAST(round(revenue * 100) AS BIGINT)), 0) AS BIGINT) AS revenue_cents
FROM p JOIN h USING (day) WHERE arrived <= published_on GROUP BY day, published_on
"""

RETURNING_VISITOR_SHARE_SQL = """
WITH d AS (SELECT DISTINCT visitor_id, CAST(server_time AS DATE) AS day FROM hit_log),
f AS (SELECT visitor_id, min(day) AS first_day FROM d GROUP BY 1)
SELECT day, count(*) AS n_visitors, count(*) FILTER (WHERE first_day < day) AS n_returning,
       count(*) FILTER (WHERE first_day < day) / count(*) AS share
FROM d JOIN f USING (visitor_id) GROUP BY 1
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT visitor_id, CAST(date_trunc('week', server_time) AS DATE) AS week FROM hit_log),
c AS (SELECT visitor_id, min(week) AS cohort_week FROM w GROUP BY 1),
a AS (SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset,
             count(*) AS n_active FROM w JOIN c USING (visitor_id) GROUP BY 1, 2),
s AS (SELECT cohort_week, n_active AS size FROM a WHERE week_offset = 0),
g AS (SELECT cohort_week, size, CAST(o AS INTEGER) AS week_offset
      FROM s, range(0, CAST(datediff('day', cohort_week, (SELECT max(week) FROM w)) / 7 AS INTEGER) + 1) t(o))
SELECT g.cohort_week, g.week_offset, coalesce(a.n_active, 0) AS n_active,
       coalesce(a.n_active, 0) / g.size AS retention
FROM g LEFT JOIN a USING (cohort_week, week_offset)
"""


def session_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, disagreements between stored session fields and visits rebuilt from the hits."""
    from tidepool.operators.sessions import session_field_audit as audit

    return audit(hit_log.unique_hits(_hits(spark, folder)))

"""Jobs over the topic archives: scans, decoding, dead letters and delivery audits.

Each job takes the Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import messages, topic_audit, tracker
from tidepool.operators.notices import parse_notices
from tidepool.operators.sessions import session_fields, session_summary
from tidepool.session import run_folder, table
from tidepool.sources import topics
from tidepool.streaming.tables import create_table

HIT_TOPIC = "web-hits"


def _topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return topics.read_archive(spark, f"{folder.rstrip('/')}/{name}.parquet")


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The web-hits topic from its earliest offset, one envelope row per message."""
    return topics.topic_scan(_topic(spark, folder, "hit_messages"), HIT_TOPIC, "earliest")


def topic_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker messages with key and value read as UTF-8 text."""
    return topics.text_scan(_topic(spark, folder, "track_messages"))


def payload_project(spark: SparkSession, folder: str) -> DataFrame:
    """Hit message values with their position, the rest of the envelope dropped."""
    return topics.payload_project(_topic(spark, folder, "hit_messages"))


def avro_decode_framed(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null hit message decoded with its own writer schema, or its reason."""
    hm = _topic(spark, folder, "hit_messages").where(F.col("value").isNotNull())
    decoded = messages.decode_topic(hm, table(spark, folder, "avro_schemas"), messages.HIT_SUBJECT)
    return decoded


def profile_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Profile changes as typed rows, tombstones as delete rows."""
    return messages.profile_changes(_topic(spark, folder, "profile_messages"),
                                    table(spark, folder, "avro_schemas"))


def extract_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """The announced path of each notification, or why there is none."""
    return parse_notices(_topic(spark, folder, "notice_messages")).select(
        "topic", "partition", "offset", "file_name", "error")


def dead_letter_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append unreadable hit, profile and tracker messages, with their envelope and reason, to a table."""
    letters = messages.dead_letters(_topic(spark, folder, "hit_messages"),
                                    _topic(spark, folder, "profile_messages"),
                                    _topic(spark, folder, "track_messages"),
                                    table(spark, folder, "avro_schemas"))
    root = run_folder(spark, "dead_letters")
    name = f"dead_letters_{root.rpartition('-')[2]}"
    create_table(spark, name, letters.schema, location=f"{root}/table")
    letters.write.insertInto(name)
    return spark.table(name)


def dead_letter_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per topic and reason, with their share of the topic."""
    hm = _topic(spark, folder, "hit_messages")
    pm = _topic(spark, folder, "profile_messages")
    tm = _topic(spark, folder, "track_messages")
    letters = messages.dead_letters(hm, pm, tm, table(spark, folder, "avro_schemas"))
    return messages.dead_letter_counts(letters, hm, pm, tm)


def _all_topics(spark: SparkSession, folder: str) -> DataFrame:
    names = ("hit_messages", "profile_messages", "track_messages", "notice_messages")
    out = _topic(spark, folder, names[0])
    for n in names[1:]:
        out = out.unionByName(_topic(spark, folder, n))
    return out


def replayed_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Positions the archives hold more than once."""
    return topic_audit.replayed_messages(_all_topics(spark, folder))


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges between consecutive messages of each partition."""
    return topic_audit.offset_gaps(_all_topics(spark, folder))


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Message and key spread over partitions, and the weight of the hottest key."""
    return topic_audit.partition_skew(_all_topics(spark, folder))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest keys of each topic."""
    return topic_audit.hot_keys(_all_topics(spark, folder))


def compacted_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    """What the profile topic holds after log compaction."""
    return topic_audit.compacted_view(_topic(spark, folder, "profile_messages"))


def _hits(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return messages.decoded_hits(_topic(spark, folder, "hit_messages"),
                                 table(spark, folder, "avro_schemas"), *columns)


def schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable hit messages per message day and writer schema."""
    return messages.schema_version_mix(_hits(spark, folder, "timestamp"))


def ingest_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: delay from event time to message time."""
    return messages.ingest_delay_stats(_hits(spark, folder, "timestamp"))


def approx_ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail ingest delay per hit topic partition."""
    return messages.delay_quantiles(_hits(spark, folder, "timestamp"))


def producer_retry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hit from its first delivery, with the number of deliveries."""
    hits = _hits(spark, folder, "timestamp").select(
        "hit_id", "timestamp", "partition", "offset", "visitor_id", "server_time",
        "event_type", "page_url")
    first = messages.first_delivery(hits)
    return first.select("hit_id", "partition", "offset", "visitor_id", "server_time",
                        "event_type", "page_url", "n_deliveries")


def event_time_disorder(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: how far hits run behind earlier event times in offset order."""
    return messages.event_time_disorder(_hits(spark, folder))


def _first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    hits = _hits(spark, folder, "timestamp").select(
        "hit_id", "timestamp", "partition", "offset", "visitor_id", "server_time",
        "page_url", "page_title", "revenue")
    return messages.first_delivery(hits).drop("n_deliveries")


def hit_sessionization(spark: SparkSession, folder: str) -> DataFrame:
    """Visits rebuilt from decoded hits, with the session fields of each hit."""
    return session_fields(_first_deliveries(spark, folder))


def session_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visit rebuilt from decoded hits."""
    return session_summary(_first_deliveries(spark, folder))


def track_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker JSON objects as typed rows (the batch form of the tracker ingest)."""
    return tracker.typed_events(tracker.objects(_topic(spark, folder, "track_messages")))


def json_key_path_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Key paths and JSON types of tracker objects, with message counts."""
    return tracker.key_path_stats(tracker.objects(_topic(spark, folder, "track_messages")))


def track_actions_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker events and distinct visitors per hour and action."""
    return tracker.actions_by_hour(tracker.objects(_topic(spark, folder, "track_messages")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# jobs above return; the test suite compares each job with its statement.

TOPIC_SCAN_SQL = "SELECT DISTINCT * FROM hit_messages WHERE topic = 'web-hits'"

PAYLOAD_PROJECT_SQL = 'SELECT DISTINCT topic, "partition", "offset", value FROM hit_messages'

TOPIC_TEXT_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text
FROM track_messages
"""

ALL_TOPICS_SQL = """
SELECT * FROM hit_messages UNION ALL SELECT * FROM profile_messages
UNION ALL SELECT * FROM track_messages UNION ALL SELECT * FROM notice_messages
"""

REPLAYED_MESSAGES_SQL = f"""
WITH m AS ({ALL_TOPICS_SQL})
SELECT topic, "partition", "offset", count(*) AS n_copies FROM m
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM ({ALL_TOPICS_SQL})),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM m)
SELECT topic, "partition", "offset" + 1 AS gap_from, nxt AS gap_until, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1
"""

PARTITION_SKEW_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM ({ALL_TOPICS_SQL})),
k AS (SELECT topic, "partition", key, count(*) AS n FROM m GROUP BY 1, 2, 3),
top AS (SELECT topic, "partition", key, n,
               row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS r
        FROM k WHERE key IS NOT NULL),
p AS (SELECT topic, "partition", sum(n) AS n_messages, count(key) AS n_keys FROM k GROUP BY 1, 2)
SELECT p.topic, p."partition", CAST(p.n_messages AS BIGINT) AS n_messages,
       p.n_messages / sum(p.n_messages) OVER (PARTITION BY p.topic) AS share, p.n_keys,
       decode(top.key) AS top_key, top.n / p.n_messages AS top_key_share
FROM p LEFT JOIN top ON top.topic = p.topic AND top."partition" = p."partition" AND top.r = 1
"""

HOT_KEYS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM ({ALL_TOPICS_SQL})),
t AS (SELECT topic, count(*) AS total FROM m GROUP BY 1),
k AS (SELECT topic, key, count(*) AS n_messages FROM m WHERE key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY n_messages DESC, key) AS INTEGER)
      AS rank FROM k)
SELECT r.topic, r.rank, decode(r.key) AS key_text, r.n_messages, r.n_messages / t.total AS share
FROM r JOIN t USING (topic) WHERE r.rank <= 10
"""

COMPACTED_VIEW_SQL = """
WITH r AS (SELECT topic, "partition", key, "offset", value, "timestamp",
                  row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
           FROM profile_messages WHERE key IS NOT NULL)
SELECT topic, "partition", key, "offset", value, "timestamp" FROM r WHERE rn = 1
"""


def schema_rollout_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of decodable hit messages each registered hit schema version could read."""
    from tidepool.operators import decode

    registry = table(spark, folder, "avro_schemas")
    schemas = decode.subject_schemas(registry, messages.HIT_SUBJECT)
    decoded = messages.decode_topic(_topic(spark, folder, "hit_messages"), registry,
                                    messages.HIT_SUBJECT)
    return messages.reader_coverage(decoded.select("schema_id", "error"), schemas,
                                    messages.HIT_SUBJECT)

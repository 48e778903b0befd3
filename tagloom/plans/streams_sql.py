"""DuckDB reference SQL for the results of the ``streams`` queries after all input is processed."""

from tagloom.plans.common_sql import (
    IS_VALID_DAY,
    IS_STRONG_RULE,
    HAS_IP_AND_TAG,
    ENTITY_TAGS_CTE,
    pair_metrics_ctes,
    scored,
)

STREAM_IP_SCORES = f"WITH {scored()} SELECT ip, tag_time, score, n_tokens FROM scores"

STREAM_CLOSED_DAY_PUBLISH = f"""
WITH {scored(IS_VALID_DAY + " AND loaded_at < try_cast(dt AS DATE) + INTERVAL 48 HOUR")}
SELECT tag_time || '_' || ip AS doc_id, ip, tag_time, score, tag_list FROM scores"""

STREAM_SCORE_ALERTS = f"""
WITH {scored()},
running AS (
    SELECT ip, tag_time, loaded_at, count(*) OVER so_far AS n, sum(points) OVER so_far AS total
    FROM tokens JOIN scores USING (ip, tag_time)
    WINDOW so_far AS (PARTITION BY ip, tag_time ORDER BY loaded_at))
SELECT ip, tag_time, min(loaded_at) AS alert_at, arg_min(total, loaded_at)::BIGINT AS score_at_alert
FROM running WHERE n >= 5 AND total >= 60 GROUP BY ip, tag_time"""

STREAM_TAG_DEDUP = f"""
SELECT DISTINCT ipid, tagid, tagweight, dt FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND {IS_VALID_DAY}"""

STREAM_TAG_WINDOWS = f"""
SELECT date_trunc('hour', loaded_at) AS window_start, tagid, count(*) AS n_rows,
       count(DISTINCT ipid) AS n_ips,
       count(*) FILTER ({IS_VALID_DAY} AND try_cast(dt AS DATE) < loaded_at::DATE) AS n_late
FROM profile_tag_ip WHERE tagid IS NOT NULL GROUP BY ALL"""

STREAM_ADDRESS_SESSIONS = """
WITH gaps AS (
    SELECT *, loaded_at > lag(loaded_at) OVER timeline + INTERVAL 30 MINUTE AS opens
    FROM profile_tag_ip WHERE ipid IS NOT NULL
    WINDOW timeline AS (PARTITION BY ipid ORDER BY loaded_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ipid ORDER BY loaded_at) AS burst
    FROM gaps)
SELECT ipid, min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS n_rows,
       count(DISTINCT tagid) AS n_tags
FROM numbered GROUP BY ipid, burst"""

STREAM_ASSOCIATION_RULES = f"""
WITH {ENTITY_TAGS_CTE}, {pair_metrics_ctes("SELECT 0, ipid, tagid, 1 FROM traits")}
SELECT tag_a, tag_b, support, confidence_ab, confidence_ba FROM metrics WHERE {IS_STRONG_RULE}"""

STREAM_INDEX_UPSERTS = """
SELECT doc_id, record_id, updated_at, doc, count(*) OVER (PARTITION BY doc_id) AS n_versions
FROM (SELECT DISTINCT * FROM index_records WHERE doc_id IS NOT NULL AND doc IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC, record_id DESC) = 1"""

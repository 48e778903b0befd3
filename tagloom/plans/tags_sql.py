"""DuckDB reference SQL for the ``tags`` queries with their default arguments."""

from tagloom.plans.common_sql import (
    IP_LONG,
    IN_REPORT_WEEK,
    IS_LEGACY_PRIVATE_IP,
    ON_REPORT_DAY,
    IS_PRIVATE_IP,
    IS_VALID_DAY,
    OBSERVATIONS_CTE,
    IS_VALID_TAG_CODE,
    HAS_IP_AND_TAG,
    TOKEN,
    TOKEN_TAG,
    TOKEN_WEIGHT,
)

SCAN_TAG_TABLE = (
    f"SELECT ipid, tagid, tagweight, dt FROM profile_tag_ip WHERE {ON_REPORT_DAY}"
)

DISTINCT_TAG_ROWS = """
SELECT ipid, tagid, tagweight, dt, count(*) AS n_copies, min(loaded_at) AS first_loaded_at
FROM profile_tag_ip GROUP BY ALL"""

TAG_ROW_QUARANTINE = f"""
SELECT * FROM (
    SELECT ipid, tagid, tagweight, dt, loaded_at,
           CASE WHEN {IS_VALID_DAY} IS NOT TRUE THEN 'bad_day'
                WHEN ({IP_LONG}) IS NULL THEN 'bad_address'
                WHEN {IS_VALID_TAG_CODE} IS NOT TRUE THEN 'bad_tag'
                WHEN regexp_matches(tagweight, '[:,]') THEN 'bad_weight' END AS reason
    FROM profile_tag_ip)
WHERE reason IS NOT NULL"""

ADDRESS_CLASSES = f"""
SELECT ipid, ip_long,
       CASE WHEN ip_long IS NULL THEN 'invalid' WHEN {IS_PRIVATE_IP} THEN 'private'
            ELSE 'public' END AS address_class,
       coalesce(NOT {IS_LEGACY_PRIVATE_IP}, false) AS legacy_kept, n_rows
FROM (SELECT ipid, {IP_LONG} AS ip_long, count(*) AS n_rows
      FROM profile_tag_ip WHERE ipid IS NOT NULL GROUP BY ipid)"""

TAG_CONFLICTS = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY ipid, dt, tagid) AS n_weights
    FROM (SELECT DISTINCT ipid, dt, tagid, tagweight FROM profile_tag_ip
          WHERE ipid IS NOT NULL AND {IS_VALID_DAY} AND {IS_VALID_TAG_CODE}))
SELECT ipid, dt, left(tagid, 7) AS family, count(*) AS n_entries, count(DISTINCT tagid) AS n_levels,
       count(DISTINCT tagid) FILTER (n_weights > 1) AS n_reweighted
FROM entries GROUP BY ALL HAVING count(*) >= 2"""

TAG_PROFILE_RANGE = f"""
SELECT ipid, list(token ORDER BY token) AS tokens, count(*) AS n_tokens
FROM (SELECT DISTINCT ipid, {TOKEN} AS token FROM profile_tag_ip
      WHERE {HAS_IP_AND_TAG} AND {IN_REPORT_WEEK})
GROUP BY ipid"""

TAG_WEIGHT_LISTS = f"""
SELECT ipid AS ip, list(tagid ORDER BY tagid) AS tagids,
       list(tagweight ORDER BY tagid, tagweight NULLS FIRST) AS tagweights
FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND dt = '2020-06-01' GROUP BY ipid"""

EXPLODE_PROFILE = f"""
SELECT ip, token, {TOKEN_TAG} AS tag, {TOKEN_WEIGHT} AS tagweight
FROM (SELECT DISTINCT ipid AS ip, {TOKEN} AS token FROM profile_tag_ip
      WHERE {HAS_IP_AND_TAG} AND dt = '2020-06-06')"""

IDENTICAL_PROFILE_GROUPS = f"""
WITH {OBSERVATIONS_CTE}
SELECT tags, count(DISTINCT ipid) AS n_ips, count(*) AS n_profiles,
       min(d)::VARCHAR AS first_day, max(d)::VARCHAR AS last_day
FROM (SELECT ipid, d, list(tagid ORDER BY tagid) AS tags FROM seen GROUP BY ipid, d)
GROUP BY tags HAVING count(DISTINCT ipid) >= 2"""

SEGMENT_MEMBERS = f"""
WITH profiles AS (
    SELECT ipid, list(DISTINCT tagid) AS tags FROM profile_tag_ip
    WHERE {HAS_IP_AND_TAG} AND {ON_REPORT_DAY} GROUP BY ipid),
searches AS (
    SELECT segment_id, list_distinct(coalesce(all_of, [])) AS all_of,
           list_distinct(coalesce(any_of, [])) AS any_of,
           list_distinct(coalesce(none_of, [])) AS none_of
    FROM tag_segments)
SELECT segment_id, ipid FROM searches, profiles
WHERE list_has_all(tags, all_of) AND NOT list_has_any(tags, none_of)
  AND (len(any_of) = 0 OR list_has_any(tags, any_of))"""

TAG_HISTORY_INTERVALS = f"""
WITH {OBSERVATIONS_CTE},
marked AS (
    SELECT *, (d - lag(d) OVER (PARTITION BY ipid, tagid ORDER BY d)) IS DISTINCT FROM 1 AS opens
    FROM seen),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ipid, tagid ORDER BY d) AS run FROM marked)
SELECT ipid, tagid, min(d)::VARCHAR AS first_day, max(d)::VARCHAR AS last_day, count(*) AS n_days,
       max(d) = (SELECT max(d) FROM seen) AS is_current
FROM runs GROUP BY ipid, tagid, run"""

DAILY_TAG_CHURN = f"""
WITH {OBSERVATIONS_CTE},
compared AS (
    SELECT d, tagid, now, was
    FROM (SELECT *, true AS now FROM seen)
    FULL JOIN (SELECT ipid, tagid, d + 1 AS d, true AS was FROM seen) USING (ipid, tagid, d))
SELECT d::VARCHAR AS dt, tagid, count(*) FILTER (was IS NULL) AS n_gained,
       count(*) FILTER (now AND was) AS n_kept, count(*) FILTER (now IS NULL) AS n_lost
FROM compared WHERE d IN (SELECT d FROM seen) AND d - 1 IN (SELECT d FROM seen) GROUP BY d, tagid"""

TAG_LEVEL_TRANSITIONS = f"""
WITH {OBSERVATIONS_CTE},
settled AS (
    SELECT ipid, left(tagid, 7) AS family, d, min(right(tagid, 3)) AS held_level
    FROM seen WHERE {IS_VALID_TAG_CODE} GROUP BY ALL HAVING count(*) = 1),
moves AS (
    SELECT a.family, a.held_level AS from_level, b.held_level AS to_level, count(*) AS n_moves
    FROM settled a JOIN settled b ON a.ipid = b.ipid AND a.family = b.family AND a.d + 1 = b.d
    GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY family, from_level) AS share FROM moves"""

FEED_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT dt, (min(loaded_at)::DATE - try_cast(dt AS DATE))::INT AS delay_days
    FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND {IS_VALID_DAY} GROUP BY ipid, tagid, tagweight, dt)
SELECT dt, delay_days, count(*) AS n_rows, max(share) AS share_arrived
FROM (SELECT *, cume_dist() OVER (PARTITION BY dt ORDER BY delay_days) AS share FROM arrivals)
GROUP BY dt, delay_days"""

SEGMENT_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY segment_id) AS size FROM ({SEGMENT_MEMBERS}))
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity,
       n_shared / least(a.size, b.size) AS containment
FROM members a JOIN members b ON a.ipid = b.ipid AND a.segment_id > b.segment_id
GROUP BY a.segment_id, b.segment_id, a.size, b.size"""

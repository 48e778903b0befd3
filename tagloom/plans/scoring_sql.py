"""DuckDB reference SQL for the ``scoring`` queries, using default arguments."""

from tagloom.plans.common_sql import (
    DOCUMENTS_CTES,
    IN_REPORT_WEEK,
    IS_JSON_OBJECT,
    IS_LEGACY_PRIVATE_IP,
    ON_REPORT_DAY,
    IS_PRIVATE_IP,
    IS_VALID_DAY,
    IS_STRONG_RULE,
    TAG_POINTS_CTE,
    june_pair_metrics_ctes,
    scored,
)

IP_SCORES = f"""
WITH {scored(ON_REPORT_DAY)}, {TAG_POINTS_CTE}
SELECT ip, score, tag_time, tag_list, p.tag_points FROM scores JOIN tag_points p USING (ip)"""

IP_SCORES_LEGACY = f"""
WITH {scored(ON_REPORT_DAY, keep="n_tokens >= 5 AND NOT " + IS_LEGACY_PRIVATE_IP)}
SELECT ip, score, tag_time, tag_list FROM scores"""

IP_SCORES_RANGE = f"""
WITH {scored(IN_REPORT_WEEK, tag_time="'week'")}
SELECT ip, n_tokens, score, tag_list FROM scores"""

SCORE_DOCUMENTS = (
    f"WITH {scored(ON_REPORT_DAY)}, {DOCUMENTS_CTES} SELECT ip, doc FROM docs"
)

IP_SCORES_BACKFILL = f"WITH {scored()} SELECT ip, tag_time, score, tag_list FROM scores"

LATE_ROW_RESCORE = f"""
WITH {scored()},
early AS (
    SELECT ip, tag_time, count(*) AS n_early, sum(points)::BIGINT AS old_score
    FROM tokens WHERE loaded_at < TIMESTAMP '2020-06-07' GROUP BY ALL HAVING count(*) >= 5)
SELECT ip, tag_time, old_score, score,
       CASE WHEN n_early IS NULL THEN 'inserted' WHEN n_early < n_tokens THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM scores LEFT JOIN early USING (ip, tag_time)"""

LATEST_SCORE_UPSERT = f"""
WITH {scored()}
SELECT ip, min(tag_time) AS first_day, max(tag_time) AS last_day, count(*) AS days_scored,
       arg_max(score, tag_time) AS last_score, max(score) AS max_score
FROM scores GROUP BY ip"""

DAILY_RUN = f"""
WITH {scored(ON_REPORT_DAY)}, {june_pair_metrics_ctes(7)}
SELECT 'scores' AS output_name, count(*) AS n_rows FROM scores
UNION ALL SELECT 'documents', count(*) FROM scores
UNION ALL SELECT 'rules', count(*) FROM metrics WHERE {IS_STRONG_RULE}"""

BLOCKLIST_EXPORT = f"""
WITH {scored(f"{IS_VALID_DAY} AND {IN_REPORT_WEEK}")},
listed AS (
    SELECT ip_long, max(score) AS score FROM scores
    WHERE score >= 60 AND NOT EXISTS (
        FROM address_ranges WHERE is_excluded AND ip_long BETWEEN first_addr AND last_addr)
    GROUP BY ip_long),
whole AS (
    SELECT bits, ip_long >> bits << bits AS n, count(*) AS n_addresses, max(score) AS max_score
    FROM listed, range(33) sizes(bits) GROUP BY ALL HAVING count(*) = 1::BIGINT << bits)
SELECT concat_ws('.', n >> 24, (n >> 16) % 256, (n >> 8) % 256, n % 256) || '/' || (32 - bits)
       AS network, n_addresses, max_score
FROM whole b
WHERE NOT EXISTS (FROM whole p WHERE p.bits > b.bits AND p.n = b.n >> p.bits << p.bits)"""

NOTE_SCORE_ENRICHMENT = f"""
WITH {scored()},
objects AS MATERIALIZED (SELECT DISTINCT record_id, doc FROM index_records WHERE {IS_JSON_OBJECT}),
members AS (
    SELECT record_id, m.key, CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS text
    FROM objects, json_each(doc) m
    QUALIFY row_number() OVER (PARTITION BY record_id, m.key ORDER BY m.id DESC) = 1),
notes AS (
    SELECT record_id, max(text) FILTER (key = 'ip') AS ip, max(text) FILTER (key = 'seen_on') AS dt
    FROM objects LEFT JOIN members USING (record_id) GROUP BY record_id)
SELECT record_id, n.ip, dt AS seen_on, max(tag_time) AS tag_time, arg_max(score, tag_time) AS score
FROM notes n LEFT JOIN scores s ON n.ip = s.ip AND tag_time <= CASE WHEN {IS_VALID_DAY} THEN dt END
GROUP BY record_id, n.ip, dt"""

VERDICT_SCORE_REPLAY = f"""
WITH {scored()},
known AS (
    SELECT verdict_id, ip, tag_time, sum(points)::BIGINT AS known_score
    FROM ip_verdicts JOIN tokens ON ip = ipid AND loaded_at <= decided_at AND NOT {IS_PRIVATE_IP}
    GROUP BY verdict_id, ip, tag_time HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY verdict_id ORDER BY tag_time DESC) = 1)
SELECT verdict_id, ipid, malicious, tag_time, known_score, score AS final_score
FROM ip_verdicts LEFT JOIN known USING (verdict_id) LEFT JOIN scores USING (ip, tag_time)"""

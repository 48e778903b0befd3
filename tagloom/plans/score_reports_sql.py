"""DuckDB reference SQL for the ``score_reports`` queries, using default arguments."""

from tagloom.plans.common_sql import (
    LABELS_CTE,
    IS_PRIVATE_IP,
    IS_VALID_DAY,
    HAS_IP_AND_TAG,
    scored,
)
from tagloom.sources.scorecard import DEFAULT_FAMILIES

_FAMILY_SUMS = ", ".join(
    f"(sum(points) FILTER (starts_with(tag, '{family}_')))::BIGINT AS {family.lower()}"
    for family in DEFAULT_FAMILIES
)

FAMILY_POINTS_WIDE = f"""
WITH {scored()}
SELECT ip, tag_time, score, {_FAMILY_SUMS}
FROM scores JOIN tokens USING (ip, tag_time) GROUP BY ip, tag_time, score"""

SCORING_FUNNEL = f"""
WITH {scored(keep="true")}
SELECT tag_time AS dt, count(*) AS n_ips,
       count(*) FILTER (ip_long IS NULL) AS n_invalid,
       count(*) FILTER ({IS_PRIVATE_IP}) AS n_private,
       count(*) FILTER (NOT {IS_PRIVATE_IP} AND n_tokens < 5) AS n_too_few,
       count(*) FILTER (NOT {IS_PRIVATE_IP} AND n_tokens >= 5) AS n_scored
FROM scores GROUP BY tag_time"""

TOP_SCORED_IPS = f"""
WITH {scored()}
SELECT s.tag_time,
       (row_number() OVER (PARTITION BY s.tag_time ORDER BY s.score DESC, s.ip))::INT AS place,
       s.ip, s.score, p.score AS previous_score
FROM scores s LEFT JOIN scores p ON p.ip = s.ip AND p.tag_time::DATE + 1 = s.tag_time::DATE
QUALIFY place <= 100"""

ROLLING_WEEK_SCORES = f"""
WITH dated AS (SELECT *, try_cast(dt AS DATE) AS d FROM profile_tag_ip WHERE {IS_VALID_DAY}),
pooled AS (
    SELECT dated.*, end_day
    FROM dated JOIN (SELECT DISTINCT dt AS end_day, d AS e FROM dated) ON d BETWEEN e - 6 AND e),
{scored("true", tag_time="end_day", source="pooled")},
activity AS (
    SELECT ipid AS ip, end_day AS tag_time, count(DISTINCT d) AS active_days
    FROM pooled WHERE {HAS_IP_AND_TAG} GROUP BY ALL)
SELECT ip, tag_time AS end_day, n_tokens, active_days, score
FROM scores JOIN activity USING (ip, tag_time)"""

SCORE_SPIKES = f"""
WITH {scored()}
SELECT s.ip, s.tag_time, s.score, count(*) AS n_prior, avg(p.score) AS baseline
FROM scores s JOIN scores p
  ON p.ip = s.ip AND s.tag_time::DATE - p.tag_time::DATE BETWEEN 1 AND 7
GROUP BY s.ip, s.tag_time, s.score
HAVING count(*) >= 3 AND s.score * count(*) >= sum(p.score + 15)"""

HIGH_SCORE_STREAKS = f"""
WITH {scored()},
high AS (
    SELECT *, tag_time::DATE - (row_number() OVER (PARTITION BY ip ORDER BY tag_time))::INT AS run
    FROM scores WHERE score >= 60)
SELECT ip, min(tag_time) AS first_day, max(tag_time) AS last_day, count(*) AS n_days,
       max(score) AS peak_score
FROM high GROUP BY ip, run HAVING count(*) >= 3"""

SUBNET_SCORE_ROLLUP = f"""
WITH {scored()},
placed AS (
    SELECT *, ip_long >> (32 - prefix_len) << (32 - prefix_len) AS n
    FROM scores, (VALUES (24), (16), (8), (0)) lengths(prefix_len))
SELECT tag_time,
       concat_ws('.', n >> 24, (n >> 16) & 255, (n >> 8) & 255, 0) || '/' || prefix_len AS network,
       prefix_len, count(*) AS n_ips, count(*) FILTER (score >= 60) AS n_high,
       sum(score)::BIGINT AS score_sum, max(score) AS max_score
FROM placed GROUP BY tag_time, n, prefix_len"""

SCORES_OUTSIDE_RANGES = f"""
WITH {scored()}
SELECT ip, tag_time, score FROM scores
WHERE NOT EXISTS (
    SELECT 1 FROM address_ranges WHERE is_excluded AND ip_long BETWEEN first_addr AND last_addr)"""

RANGE_HOLDER_SCORES = f"""
WITH {scored()}
SELECT ip, tag_time, score, range_id, holder
FROM scores LEFT JOIN address_ranges ON ip_long BETWEEN first_addr AND last_addr
QUALIFY row_number() OVER (
    PARTITION BY ip, tag_time ORDER BY last_addr::HUGEINT - first_addr, range_id) = 1"""

SCORECARD_WHAT_IF = f"""
WITH {scored()},
latest AS (
    SELECT card, tagid AS tag, points AS revised FROM scorecard_revisions
    QUALIFY row_number() OVER (
        PARTITION BY card, tagid ORDER BY valid_from DESC, revision_id DESC) = 1),
rescored AS (
    SELECT card, ip, tag_time, sum(coalesce(revised, points)) AS revised_score
    FROM tokens CROSS JOIN (SELECT DISTINCT card FROM latest) LEFT JOIN latest USING (card, tag)
    GROUP BY ALL)
SELECT card, tag_time, count(*) AS n_scored,
       count(*) FILTER (revised_score <> score) AS n_changed,
       count(*) FILTER (score < 60 AND revised_score >= 60) AS n_raised,
       count(*) FILTER (score >= 60 AND revised_score < 60) AS n_cleared,
       sum(revised_score - score)::BIGINT AS score_delta
FROM scores JOIN rescored USING (ip, tag_time) GROUP BY card, tag_time"""

DATED_SCORECARD_SCORES = f"""
WITH {scored()},
in_force AS (
    SELECT ip, tag_time, coalesce(r.points, t.points) AS points
    FROM tokens t LEFT JOIN scorecard_revisions r
      ON card = 'live' AND tagid = tag AND valid_from <= tag_time::DATE
    QUALIFY row_number() OVER (
        PARTITION BY ip, tag_time, token ORDER BY valid_from DESC, revision_id DESC) = 1)
SELECT ip, tag_time, max(scores.score) AS base_score, sum(points)::BIGINT AS score
FROM scores JOIN in_force USING (ip, tag_time) GROUP BY ip, tag_time"""

SCORECARD_COVERAGE = f"""
WITH {scored()},
used AS (
    SELECT tag, count(DISTINCT (ip, tag_time)) AS profiles, count(*) AS uses
    FROM tokens JOIN scores USING (ip, tag_time) GROUP BY tag)
SELECT coalesce(tag, tagid) AS tag, points, coalesce(profiles, 0) AS n_profiles,
       coalesce(uses, 0) AS n_tokens, coalesce(uses * points, 0) AS total_points
FROM scorecard FULL JOIN used ON tag = tagid"""

HIGH_SCORE_TAG_LIFT = f"""
WITH {scored()},
unruled AS (
    SELECT DISTINCT ip, tag_time, tag, score FROM tokens JOIN scores USING (ip, tag_time)
    WHERE tag NOT IN (SELECT tagid FROM scorecard))
SELECT tag, count(*) AS n_profiles, count(*) FILTER (score >= 60) AS n_high,
       avg((score >= 60)::INT) AS confidence,
       avg((score >= 60)::INT) / (SELECT nullif(avg((score >= 60)::INT), 0) FROM scores) AS lift
FROM unruled GROUP BY tag"""

SCORE_THRESHOLD_QUALITY = f"""
WITH {scored()}, {LABELS_CTE},
peaks AS (
    SELECT ip, malicious, max(score) AS score FROM scores JOIN judged ON ipid = ip GROUP BY ALL)
SELECT threshold, count(*) FILTER (malicious) AS true_pos,
       count(*) FILTER (NOT malicious) AS false_pos, avg(malicious::INT) AS alert_precision,
       sum(malicious::INT) / (SELECT nullif(sum(malicious::INT), 0) FROM peaks) AS alert_recall
FROM (SELECT DISTINCT score AS threshold FROM peaks) JOIN peaks ON score >= threshold
GROUP BY threshold"""

SCORE_CHANGE_REASONS = f"""
WITH {scored("dt IN ('2020-06-06', '2020-06-07')")},
moves AS (
    SELECT ip, tag, sum(if(tag_time = '2020-06-06', points, 0))::BIGINT AS old_points,
           sum(if(tag_time = '2020-06-07', points, 0))::BIGINT AS new_points
    FROM tokens GROUP BY ip, tag)
SELECT moves.*, a.score AS old_score, b.score AS new_score
FROM moves JOIN scores a USING (ip) JOIN scores b USING (ip)
WHERE a.tag_time < b.tag_time AND a.score != b.score AND old_points != new_points"""

SCORE_STABILITY = f"""
WITH {scored()},
bands AS (
    SELECT e.tag_time, count(*) FILTER (s.tag_time = e.tag_time) AS n_now,
           count(*) FILTER (s.tag_time < e.tag_time) AS n_then
    FROM (SELECT DISTINCT tag_time FROM scores) e, scores s
    WHERE try_cast(e.tag_time AS DATE) - try_cast(s.tag_time AS DATE) BETWEEN 0 AND 7
    GROUP BY e.tag_time, floor(score / 10)),
shares AS (
    SELECT *, (n_now + 0.5) / sum(n_now + 0.5) OVER (PARTITION BY tag_time) AS p,
           (n_then + 0.5) / sum(n_then + 0.5) OVER (PARTITION BY tag_time) AS q
    FROM bands)
SELECT tag_time, sum(n_now)::BIGINT AS n_scored, sum(n_then)::BIGINT AS n_before,
       sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY tag_time HAVING n_before > 0"""

TAG_INFORMATION_VALUE = f"""
WITH {LABELS_CTE},
held AS (
    SELECT DISTINCT ipid, tagid, malicious FROM profile_tag_ip JOIN judged USING (ipid)
    WHERE {HAS_IP_AND_TAG}),
shares AS (
    SELECT tagid, count(*) FILTER (malicious) AS n_malicious,
           count(*) FILTER (NOT malicious) AS n_benign,
           (n_malicious + 0.5) / (SELECT count(DISTINCT ipid) + 1 FROM held WHERE malicious) AS p,
           (n_benign + 0.5) / (SELECT count(DISTINCT ipid) + 1 FROM held WHERE NOT malicious) AS q
    FROM held GROUP BY tagid)
SELECT tagid, n_malicious, n_benign, ln(p / q) AS weight_of_evidence,
       (p - q) * ln(p / q) + (q - p) * ln((1 - p) / (1 - q)) AS information_value
FROM shares"""

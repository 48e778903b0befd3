"""DuckDB reference SQL for the ``learning`` queries with exact results, using default arguments."""

from tagloom.plans.common_sql import (
    LABELS_CTE,
    OBSERVATIONS_CTE,
    ENTITY_TAGS_CTE,
    pair_metrics_ctes,
    scored,
)

# Isotonic regression (max-min formula): the maximum over span starts of the minimum span mean.
SCORE_CALIBRATION = f"""
WITH {scored()}, {LABELS_CTE},
peaks AS (
    SELECT ip, malicious, max(score) AS score FROM scores JOIN judged ON ipid = ip GROUP BY ALL),
counts AS (
    SELECT score, count(*) AS n_ips, count(*) FILTER (malicious) AS n_malicious
    FROM peaks GROUP BY score),
spans AS (
    SELECT a.score AS low, b.score AS high,
           sum(b.n_malicious) OVER upto / sum(b.n_ips) OVER upto AS rate
    FROM counts a JOIN counts b ON a.score <= b.score
    WINDOW upto AS (PARTITION BY a.score ORDER BY b.score)),
lowest AS (
    SELECT high AS score, min(rate) OVER (PARTITION BY low ORDER BY high DESC) AS rate FROM spans)
SELECT score, n_ips, n_malicious, max(rate) AS probability
FROM counts JOIN lowest USING (score) GROUP BY ALL"""

_RISK_PROPAGATION_CTES = ", ".join(f"""risk_{step} AS (
        SELECT ipid, coalesce(max(malicious::INT), avg(tag_risk))::DOUBLE AS risk
        FROM (SELECT ipid, avg(risk) OVER (PARTITION BY tagid) AS tag_risk
              FROM traits JOIN risk_{step - 1} USING (ipid))
        LEFT JOIN judged USING (ipid) GROUP BY ipid)""" for step in range(1, 11))

VERDICT_RISK_SPREAD = f"""
WITH {ENTITY_TAGS_CTE}, {LABELS_CTE},
risk_0 AS (
    SELECT DISTINCT ipid, coalesce(malicious::INT::DOUBLE, 0.5) AS risk
    FROM traits LEFT JOIN judged USING (ipid)),
{_RISK_PROPAGATION_CTES}
SELECT ipid, malicious IS NOT NULL AS is_labelled, risk
FROM risk_10 LEFT JOIN judged USING (ipid)"""

UNUSUAL_PROFILES = f"""
WITH {OBSERVATIONS_CTE}, {pair_metrics_ctes("SELECT 0, (ipid, d), tagid, 1 FROM seen WHERE d < DATE '2020-06-07'")},
run_day AS (
    SELECT ipid, tagid, coalesce(n, 0) AS n FROM seen LEFT JOIN singles USING (tagid)
    WHERE d = DATE '2020-06-07'),
rated AS (
    SELECT a.ipid, a.tagid, -ln((coalesce(count_ab, 0) + 1) / (least(a.n, b.n) + 2)) AS surprise
    FROM run_day a JOIN run_day b ON a.ipid = b.ipid AND a.tagid > b.tagid
    LEFT JOIN together ON tag_a = a.tagid AND tag_b = b.tagid)
SELECT ipid, count(DISTINCT tagid) + 1 AS n_tags, avg(surprise) AS mean_surprise,
       max(surprise) AS max_surprise
FROM rated GROUP BY ipid"""

"""DuckDB reference SQL for the ``stages`` queries with their default arguments."""

from tagloom.plans.common_sql import (
    IP_LONG,
    IN_REPORT_WEEK,
    ON_REPORT_DAY,
    IS_PRIVATE_IP,
    IS_VALID_DAY,
    IS_STRONG_RULE,
    TAG_POINTS_CTE,
    HAS_IP_AND_TAG,
    TOKEN,
    TOKEN_TAG,
    TOKEN_WEIGHT,
    june_pair_metrics_ctes,
    matches_june_day,
    scored,
)

_TAG_ROWS = "SELECT ipid, tagid, tagweight, dt FROM profile_tag_ip"
_ALL_PROFILES = scored(ON_REPORT_DAY, keep="true")

CATALOG_LISTING = f"""
SELECT 'tagloom_staging' AS database_name, 'profile_tag_ip' AS table_name, count(*) AS n_rows
FROM profile_tag_ip WHERE {IS_VALID_DAY}"""

FILTER_DAY = f"{_TAG_ROWS} WHERE {ON_REPORT_DAY}"

FILTER_DAY_NORMALIZED = f"{_TAG_ROWS} WHERE {matches_june_day(1)}"

FILTER_DAY_RANGE = f"{_TAG_ROWS} WHERE {IN_REPORT_WEEK}"

RUN_DATE_SLICE = f"SELECT * FROM profile_tag_ip WHERE {ON_REPORT_DAY}"

ENCODE_TAG_TOKENS = (
    f"SELECT *, {TOKEN} AS token FROM ({_TAG_ROWS}) WHERE {HAS_IP_AND_TAG}"
)

DECODE_TAG_TOKENS = f"""
SELECT token, count(*) AS n_rows, {TOKEN_TAG} AS tag, {TOKEN_WEIGHT} AS tagweight
FROM (SELECT {TOKEN} AS token FROM profile_tag_ip WHERE {HAS_IP_AND_TAG}) GROUP BY token"""

IPV4_TO_LONG = f"""
SELECT DISTINCT ipid, {IP_LONG} AS ip_long FROM profile_tag_ip WHERE ipid IS NOT NULL"""

TAG_PROFILE = f"""
WITH {_ALL_PROFILES}
SELECT ip AS ipid, list(token ORDER BY token) AS tokens, count(*) AS n_tokens
FROM tokens GROUP BY ip"""

RENDER_TAG_LIST = f"WITH {_ALL_PROFILES} SELECT ip AS ipid, tag_list FROM scores"

JSON_LINES_SINK = TAG_PROFILE

MIN_TAG_GATE = f"{TAG_PROFILE} HAVING count(*) >= 5"

EXCLUDE_PRIVATE_IPS = f"""
WITH {_ALL_PROFILES} SELECT ip, n_tokens, ip_long FROM scores WHERE NOT {IS_PRIVATE_IP}"""

TAG_POINTS_LOOKUP = f"WITH {_ALL_PROFILES} SELECT ip, token, tag, points FROM tokens"

PROFILE_SCORE = f"""
WITH {_ALL_PROFILES} SELECT ip, n_tokens, score FROM scores WHERE ip_long IS NOT NULL"""

TAG_POINTS_MAP = f"""
WITH {_ALL_PROFILES}, {TAG_POINTS_CTE}
SELECT ip, p.tag_points FROM scores JOIN tag_points p USING (ip) WHERE ip_long IS NOT NULL"""

ENTITY_TAG_PAIRS = f"SELECT ipid, tagid FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND {matches_june_day(1)}"

ENTITY_BASKETS = f"""
SELECT ipid, list(tagid ORDER BY tagid) AS tags, list(n ORDER BY tagid) AS n_rows
FROM (SELECT ipid, tagid, count(*) AS n FROM ({ENTITY_TAG_PAIRS}) GROUP BY ALL) GROUP BY ipid"""

ENTITY_COUNT = f"SELECT count(DISTINCT ipid) AS n_entities FROM ({ENTITY_TAG_PAIRS})"

TAG_COOCCURRENCE = (
    f"WITH {june_pair_metrics_ctes(1)} SELECT tag_a, tag_b, count_ab FROM metrics"
)

PAIR_STATISTICS = f"""
WITH {june_pair_metrics_ctes(1)} SELECT tag_a, tag_b, count_a, count_b, count_ab, n_baskets FROM metrics"""

STRONG_RULES = f"""
WITH {june_pair_metrics_ctes(1)}
SELECT tag_a, tag_b, count_a, count_b, count_ab, support, confidence_ab, confidence_ba
FROM metrics WHERE {IS_STRONG_RULE}"""

BASKET_TAG_PAIRS = f"""
WITH {june_pair_metrics_ctes(1)},
counted AS (SELECT ipid, tagid, count(*) AS n FROM ({ENTITY_TAG_PAIRS}) GROUP BY ALL)
SELECT a.ipid, tag_a, tag_b, a.n * b.n AS n
FROM metrics JOIN counted a ON a.tagid = tag_a JOIN counted b ON b.tagid = tag_b AND b.ipid = a.ipid
WHERE {IS_STRONG_RULE}"""

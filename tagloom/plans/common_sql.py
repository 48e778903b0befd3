"""Shared SQL fragments for the DuckDB reference queries used in tests.

They favour simplicity, using self-joins and no pruning, so that they stay independent of the
optimisations in the Spark code.
"""

IS_VALID_DAY = (
    "(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001' "
    "AND try_cast(dt AS DATE) IS NOT NULL)"
)
IS_VALID_TAG_CODE = "regexp_full_match(tagid, '[A-Z0-9]{7}_[0-9]{3}')"
HAS_IP_AND_TAG = "ipid IS NOT NULL AND tagid IS NOT NULL"
TOKEN = "array_to_string(string_split(concat_ws(':', tagid, tagweight), ':')[1:2], ':')"
TOKEN_TAG = "trim(split_part(token, ':', 1), ' ')"
TOKEN_WEIGHT = "string_split(token, ':')[2]"
# DuckDB's parser also accepts NaN and trailing commas, so unit tests cover those cases instead.
IS_JSON_OBJECT = (
    "CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END"
)

IP_LONG = r"""
    CASE WHEN regexp_full_match(ipid, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
          AND list_max(try_cast(string_split(ipid, '.') AS BIGINT[])) <= 255
    THEN try_cast(split_part(ipid, '.', 1) AS BIGINT) * 16777216
       + try_cast(split_part(ipid, '.', 2) AS BIGINT) * 65536
       + try_cast(split_part(ipid, '.', 3) AS BIGINT) * 256
       + try_cast(split_part(ipid, '.', 4) AS BIGINT) END"""
IS_PRIVATE_IP = """(ip_long BETWEEN 167772160 AND 184549375 OR ip_long BETWEEN 2886729728 AND 2887778303
    OR ip_long BETWEEN 3232235520 AND 3232301055)"""
IS_LEGACY_PRIVATE_IP = "(ip_long BETWEEN 167772161 AND 184549374)"
IS_STRONG_RULE = "(support > 0.01 AND confidence_ab > 0.5 AND confidence_ba > 0.5)"

OBSERVATIONS_CTE = f"""seen AS (
    SELECT DISTINCT ipid, tagid, try_cast(dt AS DATE) AS d
    FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND {IS_VALID_DAY})"""
ENTITY_TAGS_CTE = (
    f"traits AS (SELECT DISTINCT ipid, tagid FROM entity_tags WHERE {HAS_IP_AND_TAG})"
)
LABELS_CTE = """judged AS (
    SELECT ipid, malicious FROM ip_verdicts WHERE malicious IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ipid ORDER BY decided_at DESC, verdict_id DESC) = 1)"""


def matches_june_day(day: int) -> str:
    """Build a predicate that leniently matches ``dt`` to the given day of June 2020."""
    return f"regexp_matches(dt, '^ *2020-0?6-0?{day}([ T]|$)')"


def scored(
    row_filter: str = IS_VALID_DAY,
    tag_time: str = "dt",
    keep: str = f"n_tokens >= 5 AND NOT {IS_PRIVATE_IP}",
    source: str = "profile_tag_ip",
) -> str:
    """Build the ``tokens`` and ``scores`` CTEs for the rows matching ``row_filter``."""
    return f"""
    raw_tokens AS (
        SELECT ipid, {tag_time} AS tag_time, {TOKEN} AS token, min(loaded_at) AS loaded_at
        FROM {source} WHERE {HAS_IP_AND_TAG} AND {row_filter} GROUP BY ALL),
    tokens AS (
        SELECT ipid AS ip, {IP_LONG} AS ip_long, tag_time, token, {TOKEN_TAG} AS tag,
               coalesce(points, 0) AS points, loaded_at
        FROM raw_tokens LEFT JOIN scorecard ON tagid = {TOKEN_TAG}),
    scores AS (
        SELECT * FROM (
            SELECT ip, ip_long, tag_time, count(*) AS n_tokens, sum(points)::BIGINT AS score,
                   '{{' || string_agg(token, ', ' ORDER BY token) || '}}' AS tag_list
            FROM tokens GROUP BY ip, ip_long, tag_time)
        WHERE {keep})"""


def pair_metrics_ctes(baskets_sql: str) -> str:
    """Build the ``held``, ``singles`` and ``metrics`` CTEs from (scope, basket, tagid, n) rows."""
    return f"""
    held(scope, basket, tagid, n) AS ({baskets_sql}),
    totals AS (SELECT scope, count(DISTINCT basket) AS n_baskets FROM held GROUP BY scope),
    singles AS (SELECT scope, tagid, sum(n)::BIGINT AS n FROM held GROUP BY scope, tagid),
    together AS (
        SELECT a.scope, a.tagid AS tag_a, b.tagid AS tag_b, sum(a.n * b.n)::BIGINT AS count_ab
        FROM held a JOIN held b ON a.scope = b.scope AND a.basket = b.basket AND a.tagid > b.tagid
        GROUP BY ALL),
    metrics AS (
        SELECT p.*, a.n AS count_a, b.n AS count_b, n_baskets, count_ab / n_baskets AS support,
               count_ab / a.n AS confidence_ab, count_ab / b.n AS confidence_ba
        FROM together p
        JOIN totals t ON t.scope = p.scope
        JOIN singles a ON a.scope = p.scope AND a.tagid = tag_a
        JOIN singles b ON b.scope = p.scope AND b.tagid = tag_b)"""


def june_pair_metrics_ctes(day: int, multiplicity: str = "1") -> str:
    """Build ``pair_metrics_ctes`` for a leniently matched day of June 2020, one basket per IP."""
    return pair_metrics_ctes(
        f"""SELECT 0, ipid, tagid, {multiplicity} FROM profile_tag_ip
        WHERE {HAS_IP_AND_TAG} AND {matches_june_day(day)} GROUP BY ipid, tagid"""
    )


ON_REPORT_DAY = "dt = '2020-06-07'"
IN_REPORT_WEEK = "dt BETWEEN '2020-06-01' AND '2020-06-07'"

TAG_POINTS_CTE = """tag_points AS (
    SELECT ip, string_agg(tag || '=' || points, ',' ORDER BY tag) AS tag_points
    FROM (SELECT DISTINCT ip, tag, points FROM tokens) GROUP BY ip)"""

DOCUMENTS_CTES = """
    tag_keys AS (
        SELECT ip,
               string_agg(',' || to_json(tag)::VARCHAR || ':' || points, '' ORDER BY tag) AS tail
        FROM (SELECT DISTINCT ip, tag, points FROM tokens)
        WHERE tag NOT IN ('ip', 'sorce', 'tag_time', 'tagList') GROUP BY ip),
    docs AS (
        SELECT ip, tag_time || '_' || ip AS doc_id,
               '{"ip":"' || ip || '","sorce":' || score || ',"tag_time":"' || tag_time
               || '","tagList":' || to_json(tag_list)::VARCHAR || coalesce(tail, '') || '}' AS doc
        FROM scores LEFT JOIN tag_keys USING (ip))"""

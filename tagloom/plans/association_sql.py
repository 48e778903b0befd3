"""DuckDB reference SQL for the ``association`` queries with their default parameters."""

from tagloom.plans.common_sql import (
    IP_LONG,
    OBSERVATIONS_CTE,
    IS_STRONG_RULE,
    HAS_IP_AND_TAG,
    ENTITY_TAGS_CTE,
    pair_metrics_ctes,
    june_pair_metrics_ctes,
    matches_june_day,
)

_RULE_COLUMNS = "tag_a, tag_b, support, confidence_ab, confidence_ba"
_RULE_COLUMNS_WITH_COUNT = (
    "tag_a, tag_b, count_ab, support, confidence_ab, confidence_ba"
)
_ENTITY_PAIR_METRICS_CTES = (
    f"{ENTITY_TAGS_CTE}, {pair_metrics_ctes('SELECT 0, ipid, tagid, 1 FROM traits')}"
)

_DIRECTED_RULES_CTE = f"""directed AS (
    SELECT tag_a AS tagid, tag_b AS other, confidence_ab AS confidence FROM metrics WHERE {IS_STRONG_RULE}
    UNION ALL SELECT tag_b, tag_a, confidence_ba FROM metrics WHERE {IS_STRONG_RULE})"""

_FREQUENT_ITEMSETS_CTES = f"""
    day_tags AS (
        SELECT DISTINCT ipid, tagid FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND {matches_june_day(1)}),
    day_size AS (SELECT count(DISTINCT ipid) AS n FROM day_tags),
    grown AS (
        SELECT [tagid] AS tags, ipid FROM day_tags, day_size
        QUALIFY count(*) OVER (PARTITION BY tagid) >= greatest(5, n // 100 + 1)
        UNION ALL
        SELECT list_append(g.tags, tagid), ipid FROM grown g JOIN day_tags USING (ipid), day_size
        WHERE tagid > g.tags[-1]
        QUALIFY count(*) OVER (PARTITION BY g.tags, tagid) >= greatest(5, n // 100 + 1)),
    frequent AS (
        SELECT tags, len(tags)::INT AS n_tags, count(*) AS n_ips, count(*) / n AS support
        FROM grown, day_size GROUP BY tags, n)"""

TAG_ASSOCIATION_RULES = f"WITH {june_pair_metrics_ctes(1)} SELECT {_RULE_COLUMNS} FROM metrics WHERE {IS_STRONG_RULE}"

TAG_ASSOCIATION_RULES_ROWS = f"""
WITH {june_pair_metrics_ctes(1, "count(*)")} SELECT {_RULE_COLUMNS} FROM metrics WHERE {IS_STRONG_RULE}"""

DAILY_ASSOCIATION_RULES = f"""
WITH {OBSERVATIONS_CTE}, {pair_metrics_ctes("SELECT d::VARCHAR, ipid, tagid, 1 FROM seen")}
SELECT scope AS dt, {_RULE_COLUMNS} FROM metrics WHERE {IS_STRONG_RULE}"""

TAG_FREQUENCY = f"""
WITH taken AS (SELECT * FROM profile_tag_ip WHERE {HAS_IP_AND_TAG} AND {matches_june_day(1)})
SELECT tagid, count(*) AS tag_count, count(DISTINCT ipid) AS ip_count,
       (SELECT count(DISTINCT ipid) FROM taken) AS n_entities
FROM taken GROUP BY tagid"""

CANDIDATE_TAG_PAIRS = f"""
WITH {june_pair_metrics_ctes(1)}
SELECT a.tagid AS tag_a, b.tagid AS tag_b, a.n AS count_a, b.n AS count_b
FROM singles a JOIN singles b ON a.tagid > b.tagid"""

RULE_METRICS = f"""
WITH {june_pair_metrics_ctes(1)}
SELECT tag_a, tag_b, count_a, count_b, count_ab, support, confidence_ab, confidence_ba
FROM metrics"""

_WEEKLY_BASKETS = """
    SELECT d >= DATE '2020-06-01', (ipid, d), tagid, 1 FROM seen
    WHERE d BETWEEN DATE '2020-05-25' AND DATE '2020-06-07'"""

RULE_DRIFT = f"""
WITH {OBSERVATIONS_CTE}, {pair_metrics_ctes(_WEEKLY_BASKETS)},
weekly AS (SELECT scope, tag_a, tag_b, support, {IS_STRONG_RULE} AS strong FROM metrics)
SELECT tag_a, tag_b,
       CASE WHEN o.strong AND n.strong THEN 'kept' WHEN n.strong THEN 'new'
            ELSE 'gone' END AS status,
       coalesce(o.support, 0) AS old_support, coalesce(n.support, 0) AS new_support
FROM (FROM weekly WHERE NOT scope) o FULL JOIN (FROM weekly WHERE scope) n USING (tag_a, tag_b)
WHERE o.strong OR n.strong"""

_NETWORK_BASKETS = f"""
    SELECT (n >> 24) || '.' || ((n >> 16) & 255) || '.0.0/16', (ipid, d), tagid, 1
    FROM (SELECT *, {IP_LONG} AS n FROM seen) WHERE n IS NOT NULL"""

NETWORK_ASSOCIATION_RULES = f"""
WITH {OBSERVATIONS_CTE}, {pair_metrics_ctes(_NETWORK_BASKETS)}
SELECT scope AS network, {_RULE_COLUMNS_WITH_COUNT} FROM metrics WHERE {IS_STRONG_RULE} AND count_ab >= 5"""

WIDE_VOCABULARY_RULES = f"""
WITH {_ENTITY_PAIR_METRICS_CTES}
SELECT {_RULE_COLUMNS_WITH_COUNT} FROM metrics
WHERE count_ab >= 5 AND confidence_ab > 0.5 AND confidence_ba > 0.5"""

RELATED_TAGS_TOP = f"""
WITH {_ENTITY_PAIR_METRICS_CTES},
partners AS (
    SELECT unnest([tag_a, tag_b]) AS tagid, unnest([tag_b, tag_a]) AS related_tag, count_ab,
           (count_ab * n_baskets) / (count_a * count_b) AS lift
    FROM metrics WHERE count_ab >= 3)
SELECT tagid,
       (row_number() OVER (
           PARTITION BY tagid ORDER BY lift DESC, count_ab DESC, related_tag))::INT AS place,
       related_tag, count_ab, lift
FROM partners QUALIFY place <= 10"""

EXCLUSIVE_TAG_PAIRS = f"""
WITH {OBSERVATIONS_CTE}, {pair_metrics_ctes("SELECT 0, (ipid, d), tagid, 1 FROM seen")},
chance AS (
    SELECT a.tagid AS tag_a, b.tagid AS tag_b, a.n * b.n AS both_counts, n_baskets
    FROM singles a, singles b, totals WHERE a.tagid > b.tagid)
SELECT tag_a, tag_b, coalesce(t.count_ab, 0) AS count_ab, both_counts / n_baskets AS expected
FROM chance LEFT JOIN together t USING (tag_a, tag_b)
WHERE both_counts >= 5 * n_baskets AND 5 * coalesce(t.count_ab, 0) * n_baskets < both_counts"""

NEXT_DAY_TAG_RULES = f"""
WITH {OBSERVATIONS_CTE},
earlier AS (SELECT a.* FROM seen a SEMI JOIN seen b ON a.ipid = b.ipid AND a.d + 1 = b.d),
gained AS (
    SELECT b.* FROM seen b ANTI JOIN seen a
    ON a.ipid = b.ipid AND a.tagid = b.tagid AND a.d + 1 = b.d),
followed AS (
    SELECT a.tagid AS tag_before, b.tagid AS tag_after, count(*) AS count_ab
    FROM earlier a JOIN gained b ON a.ipid = b.ipid AND a.d + 1 = b.d GROUP BY ALL)
SELECT followed.*, count_ab / (SELECT count(DISTINCT (ipid, d)) FROM earlier) AS support,
       count_ab / n AS confidence
FROM followed JOIN (SELECT tagid, count(*) AS n FROM earlier GROUP BY tagid) ON tagid = tag_before
WHERE count_ab >= 5"""

MISSING_TAG_SUGGESTIONS = f"""
WITH {june_pair_metrics_ctes(1)}, {_DIRECTED_RULES_CTE}
SELECT h.basket AS ipid, other AS suggested_tag, tagid AS because_tag, confidence
FROM held h JOIN directed USING (tagid)
WHERE NOT EXISTS (SELECT 1 FROM held x WHERE x.basket = h.basket AND x.tagid = other)
QUALIFY row_number() OVER (PARTITION BY h.basket, other ORDER BY confidence DESC, tagid) = 1"""

FREQUENT_TAG_SETS = f"WITH RECURSIVE {_FREQUENT_ITEMSETS_CTES} SELECT * FROM frequent"

MULTI_TAG_RULES = f"""
WITH RECURSIVE {_FREQUENT_ITEMSETS_CTES},
split AS (SELECT *, unnest(tags) AS then_tag FROM frequent),
implied AS (
    SELECT c.tags AS if_tags, then_tag, s.n_ips, s.support, c.n_ips AS n_if
    FROM split s JOIN frequent c ON c.tags = list_filter(s.tags, lambda t: t <> s.then_tag))
SELECT if_tags, then_tag, n_ips, support, n_ips / n_if AS confidence FROM implied r
WHERE len(if_tags) >= 2 AND 2 * n_ips > n_if AND NOT EXISTS (
    SELECT 1 FROM implied s
    WHERE s.then_tag = r.then_tag AND len(s.if_tags) < len(r.if_tags)
      AND list_has_all(r.if_tags, s.if_tags) AND s.n_ips * r.n_if >= r.n_ips * s.n_if)"""

RULE_TAG_CLUSTERS = f"""
WITH RECURSIVE {june_pair_metrics_ctes(1)}, {_DIRECTED_RULES_CTE},
reach AS (
    SELECT tagid, other FROM directed
    UNION SELECT r.tagid, d.other FROM reach r JOIN directed d ON d.tagid = r.other)
SELECT tagid, min(other) AS cluster_tag, count(*) AS cluster_size,
       (SELECT count(*) FROM directed d WHERE d.tagid = reach.tagid) AS n_links
FROM reach GROUP BY tagid"""

LINKED_ADDRESS_GROUPS = f"""
WITH RECURSIVE {ENTITY_TAGS_CTE},
rare AS (SELECT * FROM traits QUALIFY count(*) OVER (PARTITION BY tagid) <= 50),
links AS (
    SELECT a.ipid, b.ipid AS other FROM rare a JOIN rare b USING (tagid)
    GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT DISTINCT ipid, ipid AS origin FROM traits
    UNION SELECT other, origin FROM reach JOIN links USING (ipid) WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY group_ip) AS group_size
FROM (SELECT ipid, min(origin) AS group_ip FROM reach GROUP BY ipid)"""

SIMILAR_ADDRESS_PAIRS = f"""
WITH {ENTITY_TAGS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY ipid) AS n FROM traits QUALIFY n >= 5)
SELECT a.ipid AS ip_a, b.ipid AS ip_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.tagid = b.tagid AND a.ipid > b.ipid
GROUP BY a.ipid, b.ipid, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""

"""DuckDB reference SQL for the ``search_index`` queries, using default arguments."""

from tagloom.plans.common_sql import (
    DOCUMENTS_CTES,
    IS_JSON_OBJECT,
    ON_REPORT_DAY,
    scored,
)

_SINGLE_LINE_DOC = "replace(replace(doc, chr(13), ' '), chr(10), ' ')"

PUBLISH_IP_SCORES = f"""
WITH {scored(ON_REPORT_DAY)}, {DOCUMENTS_CTES}
SELECT doc_id, '{{"index":{{"_index":"ip_tag","_id":"' || doc_id || '"}}}}' AS action, doc
FROM docs"""

PUBLISH_SCORES_ONE_BY_ONE = f"""
WITH {scored(ON_REPORT_DAY)}, {DOCUMENTS_CTES}
SELECT ip, 'ip_tag' AS index_name, 'repo' AS doc_type, doc FROM docs"""

BULK_INDEX_SINK = f"""
SELECT record_id, doc_id, {_SINGLE_LINE_DOC} AS doc
FROM (SELECT DISTINCT * FROM index_records WHERE doc IS NOT NULL)
QUALIFY doc_id IS NULL
     OR row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC, record_id DESC) = 1"""

INDEX_DOCUMENTS = """
SELECT record_id, 'ip_tag' AS index_name, 'repo' AS doc_type, doc
FROM index_records WHERE doc IS NOT NULL"""

BULK_ACTIONS = f"""
SELECT '{{"index":{{"_index":"ip_tag"'
       || CASE WHEN doc_id IS NULL THEN '' ELSE ',"_id":' || to_json(doc_id)::VARCHAR END
       || '}}}}' AS action,
       {_SINGLE_LINE_DOC} AS doc
FROM index_records WHERE doc IS NOT NULL"""

INDEX_DELTA_ACTIONS = f"""
WITH {scored("dt IN ('2020-06-06', '2020-06-07')")}
SELECT ip,
       CASE WHEN o.score IS NULL THEN 'create' WHEN n.score IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.score AS old_score, n.score AS new_score, n.tag_list
FROM (FROM scores WHERE tag_time = '2020-06-06') o
FULL JOIN (FROM scores WHERE tag_time = '2020-06-07') n USING (ip)
WHERE o.tag_list IS DISTINCT FROM n.tag_list"""

INDEX_RECORD_QUARANTINE = rf"""
SELECT DISTINCT record_id,
       CASE WHEN doc IS NULL OR regexp_full_match(doc, '[ \t\r\n]*') THEN 'no_doc'
            WHEN NOT {IS_JSON_OBJECT} THEN 'not_object'
            WHEN doc_id = '' OR strlen(doc_id) > 512 THEN 'bad_id' ELSE 'ok' END AS status,
       strlen(doc) AS doc_bytes
FROM index_records"""

INDEX_FIELD_CENSUS = f"""
WITH objects AS MATERIALIZED (SELECT DISTINCT record_id, doc FROM index_records WHERE {IS_JSON_OBJECT}),
members AS (
    SELECT m.key AS field,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                       WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM objects, json_each(doc) m
    QUALIFY row_number() OVER (PARTITION BY record_id, m.key ORDER BY m.id DESC) = 1)
SELECT field, kind AS json_type, count(*) AS n_records,
       sum((kind <> 'null')::INT) OVER (PARTITION BY field) >= 2 AS has_conflict
FROM members GROUP BY field, kind"""

"""Reference DuckDB SQL for the results of the `graph` jobs, run against the landed tables."""

from drugweave.functions.columns import WHITE_SPACE

LOAD_SAVED_LINKS = """
SELECT link_no, node_a_id || '_' || node_b_id AS id, l.type,
    CASE WHEN l.type = 2 THEN ['publication', 'clinical_trial', 'journal'][b.type] END AS mention_type,
    node_a_id, node_b_id, if(l.type = 1, b.date, l.date) AS date
FROM saved_links l JOIN saved_nodes a ON a.id = node_a_id JOIN saved_nodes b ON b.id = node_b_id
WHERE (l.type = 1 AND a.type = 3 AND b.type IN (1, 2)) OR (l.type = 2 AND a.type = 4 AND b.type IN (1, 2, 3))
QUALIFY link_no = min(link_no) OVER (PARTITION BY node_a_id, node_b_id)
"""

VALIDATE_NODES = f"""
WITH known AS (SELECT *, if(type IN (1, 2), title, name) AS label FROM saved_nodes WHERE type BETWEEN 1 AND 4)
SELECT id, type, 'repeated' AS reason, min(id) OVER (PARTITION BY type, label) AS first_id
FROM known WHERE label NOTNULL QUALIFY id > first_id
UNION ALL SELECT id, type, 'unknown_type', NULL FROM saved_nodes WHERE type NOT BETWEEN 1 AND 4
UNION ALL SELECT id, type, if(type IN (1, 2), 'no_title', 'no_name'), NULL FROM known WHERE label ISNULL
UNION ALL SELECT id, type, 'no_atccode', NULL FROM known WHERE type = 4 AND atccode ISNULL
UNION ALL SELECT id, type, 'unclean_name', NULL FROM known WHERE type = 4 AND name <> trim(lower(name), '{WHITE_SPACE}')
UNION ALL SELECT id, type, 'foreign_field', NULL FROM known
WHERE (type <> 4 AND atccode NOTNULL) OR if(type IN (1, 2), name, coalesce(title, base_id, date::TEXT)) NOTNULL
"""

VALIDATE_LINKS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT l.link_no,
    CASE WHEN l.type NOT IN (1, 2) THEN 'unknown_type'
        WHEN a.id ISNULL OR b.id ISNULL THEN 'missing_node'
        WHEN a.type <> if(l.type = 1, 3, 4) THEN 'bad_node_a'
        WHEN b.type NOT BETWEEN 1 AND if(l.type = 1, 2, 3) THEN 'bad_node_b'
        ELSE 'repeated' END AS reason,
    CASE WHEN reason = 'repeated' THEN kept.link_no END AS kept_link_no
FROM saved_links l
LEFT JOIN saved_nodes a ON a.id = l.node_a_id
LEFT JOIN saved_nodes b ON b.id = l.node_b_id
LEFT JOIN load_saved_links kept ON kept.node_a_id = l.node_a_id AND kept.node_b_id = l.node_b_id
WHERE kept.link_no IS DISTINCT FROM l.link_no
"""

# Expected mentions derived from a stored graph's names, titles and published links, each with its first document.
IMPLIED_MENTIONS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
in_documents AS (
    SELECT a.id AS node_a_id, b.id AS node_b_id, b.date, b.id AS document_id,
        if(b.type = 1, 'publication', 'clinical_trial') AS mention_type
    FROM (FROM saved_nodes WHERE type = 4 AND name <> '') a
    JOIN (FROM saved_nodes WHERE type IN (1, 2)) b ON contains(b.title, a.name)
)
FROM in_documents
UNION ALL
SELECT m.node_a_id, p.node_a_id, first(m.date ORDER BY document_id), min(document_id), 'journal'
FROM in_documents m JOIN load_saved_links p ON p.type = 1 AND p.node_b_id = document_id
GROUP BY m.node_a_id, p.node_a_id
"""

AUDIT_SAVED_MENTIONS = f"""
WITH implied_mentions AS MATERIALIZED ({IMPLIED_MENTIONS}),
load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT node_a_id, node_b_id,
    CASE WHEN s.node_a_id ISNULL THEN 'missing' WHEN e.node_a_id ISNULL THEN 'unsupported'
        ELSE 'wrong_date' END AS finding,
    e.date AS expected_date, s.date AS stored_date
FROM implied_mentions e FULL JOIN (FROM load_saved_links WHERE type = 2) s USING (node_a_id, node_b_id)
WHERE s.node_a_id ISNULL OR e.node_a_id ISNULL OR e.date IS DISTINCT FROM s.date
"""

REPAIR_SAVED_GRAPH = f"""
WITH implied_mentions AS MATERIALIZED ({IMPLIED_MENTIONS}),
load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT row_number() OVER (
        ORDER BY type, mention_type = 'journal', if(type = 2, node_a_id, 0), document_id, node_a_id, node_b_id
    ) - 1 AS link_no,
    node_a_id || '_' || node_b_id AS id, type, mention_type, node_a_id, node_b_id, date
FROM (
    SELECT 2 AS type, * FROM implied_mentions
    UNION ALL SELECT 1, node_a_id, node_b_id, date, node_b_id, NULL FROM load_saved_links WHERE type = 1
)
"""

EXPORT_NESTED_GRAPH = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
written AS (
    SELECT id, {{
        'id': id, 'type': type, 'name': CASE WHEN type IN (3, 4) THEN name END,
        'atccode': CASE WHEN type = 4 THEN atccode END, 'title': CASE WHEN type IN (1, 2) THEN title END,
        'date': CASE WHEN type IN (1, 2) THEN date::VARCHAR || 'T00:00:00.000Z' END,
        'base_id': CASE WHEN type IN (1, 2) THEN base_id END
    }} AS node
    FROM saved_nodes
)
SELECT link_no, l.id, l.type, a.node AS node_a, b.node AS node_b, l.date::VARCHAR || 'T00:00:00.000Z' AS date
FROM load_saved_links l JOIN written a ON a.id = node_a_id JOIN written b ON b.id = node_b_id
"""

FLATTEN_NESTED_GRAPH = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
export_nested_graph AS MATERIALIZED ({EXPORT_NESTED_GRAPH})
SELECT l.id, mention_type, l.date, node_a_id, node_a.name AS node_a_name, node_a.atccode AS node_a_atccode,
    node_b_id, node_b.type AS node_b_type, node_b.name AS node_b_name, node_b.title AS node_b_title,
    left(node_b.date, 10)::DATE AS node_b_date, node_b.base_id AS node_b_base_id
FROM load_saved_links l JOIN export_nested_graph USING (link_no) WHERE l.type = 2
"""

"""Reference DuckDB SQL for the results of the `lookups` jobs, run against the landed tables."""

from drugweave.plans.cleaning_sql import MISSING_MARKERS
from drugweave.plans.graph_sql import LOAD_SAVED_LINKS

DRUG_MENTIONS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT link_no, a.id AS drug_id, a.name AS drug, b.id, b.type, b.name, b.title, b.base_id, l.date
FROM load_saved_links l JOIN saved_nodes a ON a.id = node_a_id JOIN saved_nodes b ON b.id = node_b_id
WHERE l.type = 2 AND a.name IN ('orquenol', 'thuzamel', 'Velquorin', 'nosuchdrug')
"""

JOURNAL_RANKING = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT b.id AS journal_id, b.name AS journal, count(DISTINCT a.name) AS n_drugs,
    rank() OVER (ORDER BY count(DISTINCT a.name) DESC) AS rank
FROM load_saved_links JOIN saved_nodes a ON a.id = node_a_id JOIN saved_nodes b ON b.id = node_b_id
WHERE mention_type = 'journal' AND b.name NOTNULL
GROUP BY b.id, b.name
"""

INCIDENT_LINKS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
wanted AS (SELECT id FROM saved_nodes WHERE name IN ('velquorin', 'kivrastam', 'quellhaven clinical letters'))
SELECT link_filter, link_no, id, type, node_a_id, node_b_id, date
FROM load_saved_links JOIN (VALUES (0), (1), (2)) filters(link_filter) ON link_filter IN (0, type)
WHERE node_a_id IN (FROM wanted) OR node_b_id IN (FROM wanted)
"""

NODE_DEGREES = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT n.id, n.type, count(*) FILTER (l.type = 1) AS n_published,
    count(*) FILTER (mention_type IN ('publication', 'clinical_trial')) AS n_document_mentions,
    count(*) FILTER (mention_type = 'journal') AS n_journal_mentions, count(l.type) AS degree
FROM saved_nodes n
LEFT JOIN (SELECT unnest([node_a_id, node_b_id]) AS id, type, mention_type FROM load_saved_links) l ON l.id = n.id
GROUP BY n.id, n.type
"""

DRUG_MENTION_LISTS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT a.id AS drug_id, a.name AS drug, count(link_no) AS n_mentions,
    coalesce(list({{'id': b.id, 'type': b.type, 'date': l.date}} ORDER BY link_no)
        FILTER (link_no NOTNULL), []) AS mentions
FROM saved_nodes a LEFT JOIN load_saved_links l ON node_a_id = a.id LEFT JOIN saved_nodes b ON b.id = node_b_id
WHERE a.type = 4
GROUP BY a.id, a.name
"""

DRUG_MENTION_PAGES = f"""
WITH drug_mention_lists AS MATERIALIZED ({DRUG_MENTION_LISTS})
SELECT drug_id, drug, skipped // 500 + 1 AS page, n_mentions, mentions[skipped + 1:skipped + 500] AS mentions
FROM (SELECT *, unnest(range(0, n_mentions, 500)) AS skipped FROM drug_mention_lists)
"""

ANSWER_MENTION_REQUESTS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT request_id, drug_name, count(d.id) > 0 AS found,
    count(DISTINCT node_b_id) FILTER (mention_type = 'publication') AS n_publications,
    count(DISTINCT node_b_id) FILTER (mention_type = 'clinical_trial') AS n_trials,
    count(DISTINCT node_b_id) FILTER (mention_type = 'journal') AS n_journals,
    max(l.date) AS latest_date
FROM (SELECT request_id, unnest(drug_names) AS drug_name FROM mention_requests)
LEFT JOIN saved_nodes d ON d.type = 4 AND d.name = drug_name
LEFT JOIN load_saved_links l ON node_a_id = d.id
WHERE drug_name NOTNULL
GROUP BY request_id, drug_name
"""

CORRECT_REQUEST_NAMES = rf"""
WITH missing_markers AS MATERIALIZED ({MISSING_MARKERS}),
stored AS (
    SELECT DISTINCT name FROM saved_nodes WHERE type = 4 AND name NOTNULL
), unanswered AS (
    SELECT drug_name, count(DISTINCT request_id) AS n_requests, nullif(regexp_replace(
        regexp_replace(lower(drug_name), '\\x[\pL\pN_]{{2}}', '', 'g'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS word
    FROM (SELECT request_id, unnest(drug_names) AS drug_name FROM mention_requests)
    WHERE drug_name NOT IN (FROM stored) AND drug_name NOT IN (FROM missing_markers)
    GROUP BY drug_name
), edits AS (
    SELECT *, unnest(range(length(name) + 1)) AS i
    FROM unanswered JOIN stored ON abs(length(word) - length(name)) <= 1 WHERE word NOT IN (FROM stored)
)
SELECT drug_name, name AS suggestion, 'spelling' AS reason, n_requests FROM unanswered JOIN stored ON word = name
UNION
SELECT drug_name, name, 'typo', n_requests FROM edits
WHERE left(word, i) = left(name, i)
    AND (substr(word, i + 2) IN (substr(name, i + 1), substr(name, i + 2)) OR substr(word, i + 1) = substr(name, i + 2))
"""

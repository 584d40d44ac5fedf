"""DuckDB SQL reference queries for the jobs in `merges`, run against the landing tables."""

from drugweave.plans.cleaning_sql import (
    CLEANED_DRUG_LISTS,
    CLEANED_RECORDS,
    CURATED_DOCUMENTS,
    CURATE_DRUGS,
    CURATE_PUBLICATIONS,
    CURATE_TRIALS,
    JOURNAL_DIMENSION,
)
from drugweave.plans.graph_sql import LOAD_SAVED_LINKS
from drugweave.plans.mentions_sql import DOCUMENT_MENTIONS

MERGE_PUBLICATION_BATCHES = f"""
WITH curate_publications AS MATERIALIZED ({CURATE_PUBLICATIONS}),
cleaned_records AS MATERIALIZED ({CLEANED_RECORDS})
SELECT p.*, n_copies, last_fetched_at
FROM curate_publications p JOIN (
    SELECT min(row_no) AS row_no, count(*) AS n_copies, max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
    FROM cleaned_records c JOIN raw_publications USING (row_no) WHERE source = 'publication' GROUP BY c.title
) USING (row_no)
"""

NEXT_DRUGS = f"""
WITH cleaned_drug_lists AS MATERIALIZED ({CLEANED_DRUG_LISTS})
FROM cleaned_drug_lists WHERE edition = 'next' AND name NOTNULL QUALIFY row_no = min(row_no) OVER (PARTITION BY name)
"""

MERGE_DRUG_LIST = f"""
WITH curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
next_drugs AS MATERIALIZED ({NEXT_DRUGS})
SELECT name, row_number() OVER (ORDER BY o.position NULLS LAST, n.row_no) - 1 AS drug_id,
    CASE WHEN o.name ISNULL THEN 'added' WHEN n.name ISNULL THEN 'withdrawn'
        WHEN o.atccode IS DISTINCT FROM n.atccode THEN 'recoded' ELSE 'unchanged' END AS status,
    if(n.name ISNULL, o.atccode, n.atccode) AS atccode, o.atccode AS old_atccode
FROM curate_drugs o FULL JOIN next_drugs n USING (name)
"""

BACKFILL_MENTIONS = f"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
next_drugs AS MATERIALIZED ({NEXT_DRUGS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
wanted AS (
    SELECT name AS drug, source, d.row_no, date, journal FROM curated_documents d
    JOIN next_drugs ON contains(title, name)
)
SELECT drug, source, row_no, 'add' AS change, date, journal FROM (FROM wanted EXCEPT FROM document_mentions)
UNION ALL SELECT drug, source, row_no, 'remove', date, journal FROM (FROM document_mentions EXCEPT FROM wanted)
"""

# Curated records with the id of their matching saved node, or a newly assigned id if there is no match.
INCOMING_NODES = f"""
WITH curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
journal_dimension AS MATERIALIZED ({JOURNAL_DIMENSION}),
curate_publications AS MATERIALIZED ({CURATE_PUBLICATIONS}),
curate_trials AS MATERIALIZED ({CURATE_TRIALS}),
records AS (
    SELECT 1 AS turn, 4 AS type, name, atccode, row_no FROM curate_drugs
    UNION ALL BY NAME SELECT 2 AS turn, 3 AS type, name, position AS row_no FROM journal_dimension
    UNION ALL BY NAME SELECT 3 AS turn, 1 AS type, * FROM curate_publications
    UNION ALL BY NAME SELECT 4 AS turn, 2 AS type, * FROM curate_trials
), known AS (
    SELECT type, if(type IN (1, 2), title, name) AS label, min(id) AS saved_id FROM saved_nodes GROUP BY ALL
)
SELECT r.*, saved_id ISNULL AS is_new, coalesce(
    saved_id,
    (SELECT coalesce(max(id), -1) FROM saved_nodes) + row_number() OVER (PARTITION BY saved_id ORDER BY turn, row_no)
) AS id
FROM records r LEFT JOIN known k ON k.type = r.type AND k.label IS NOT DISTINCT FROM coalesce(r.name, r.title)
"""

MERGE_GRAPH_NODES = f"""
WITH incoming_nodes AS MATERIALIZED ({INCOMING_NODES})
SELECT *, if(id IN (SELECT id FROM incoming_nodes), 'matched', 'saved') AS status FROM saved_nodes
UNION ALL SELECT id, type, name, atccode, title, date, base_id, 'new' FROM incoming_nodes WHERE is_new
"""

MERGE_GRAPH_LINKS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
incoming_nodes AS MATERIALIZED ({INCOMING_NODES}),
merge_graph_nodes AS MATERIALIZED ({MERGE_GRAPH_NODES}),
earlier AS (
    SELECT node_a_id, node_b_id, type, mention_type, date, false AS is_new FROM load_saved_links
    UNION ALL
    SELECT j.id, d.id, 1, NULL, d.date, true
    FROM incoming_nodes d JOIN incoming_nodes j ON j.type = 3 AND j.name = d.journal WHERE d.is_new
), mentions AS (
    SELECT a.id AS drug_id, b.id AS document_id, 2, if(b.type = 1, 'publication', 'clinical_trial'), b.date, true
    FROM (FROM merge_graph_nodes WHERE type = 4 AND name <> '') a
    JOIN (FROM merge_graph_nodes WHERE type IN (1, 2)) b ON contains(b.title, a.name) AND 'new' IN (a.status, b.status)
)
FROM earlier
UNION ALL FROM mentions
UNION ALL
SELECT drug_id, p.node_a_id, 2, 'journal', first(m.date ORDER BY document_id), true
FROM mentions m JOIN earlier p ON p.type = 1 AND p.node_b_id = document_id
ANTI JOIN load_saved_links kept ON kept.node_a_id = drug_id AND kept.node_b_id = p.node_a_id
GROUP BY drug_id, p.node_a_id
"""

PUBLICATION_HISTORY = f"""
WITH cleaned_records AS MATERIALIZED ({CLEANED_RECORDS}),
fetches AS (
    SELECT base_id, row_no, fetched_at AT TIME ZONE 'UTC' AS fetched, c.title, c.date, c.journal,
        row_number() OVER (PARTITION BY base_id ORDER BY fetched_at, row_no) AS place,
        row_number() OVER (PARTITION BY base_id, c.title, c.date, c.journal ORDER BY fetched_at, row_no) AS copy_no
    FROM cleaned_records c JOIN raw_publications USING (row_no)
    WHERE source = 'publication' AND base_id NOTNULL AND fetched_at NOTNULL
)
SELECT base_id, row_number() OVER in_order AS version, title, date, journal, arg_min(row_no, place) AS first_row_no,
    count(*) AS n_rows, min(fetched) AS valid_from, lead(min(fetched)) OVER in_order AS valid_to
FROM fetches
GROUP BY base_id, title, date, journal, place - copy_no
WINDOW in_order AS (PARTITION BY base_id ORDER BY min(place))
"""

EXPIRE_GRAPH_DOCUMENTS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
expired AS (SELECT id FROM saved_nodes WHERE type IN (1, 2) AND date < DATE '2014-01-01'),
support AS (
    SELECT m.node_a_id, p.node_a_id AS node_b_id, min(n.id) AS lowest, min(n.id) FILTER (e.id ISNULL) AS lowest_left,
        first(n.date ORDER BY n.id) FILTER (e.id ISNULL) AS date_left
    FROM saved_nodes n
    JOIN load_saved_links m ON m.type = 2 AND m.node_b_id = n.id
    JOIN load_saved_links p ON p.type = 1 AND p.node_b_id = n.id
    LEFT JOIN expired e ON e.id = n.id
    GROUP BY m.node_a_id, p.node_a_id
)
SELECT l.* REPLACE (if(lowest <> lowest_left, date_left, date) AS date)
FROM load_saved_links l LEFT JOIN support USING (node_a_id, node_b_id)
WHERE node_b_id NOT IN (FROM expired) AND (lowest ISNULL OR lowest_left NOTNULL)
"""

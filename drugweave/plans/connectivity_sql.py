"""Reference DuckDB SQL queries for the jobs in `connectivity`, run against the landed tables."""

from drugweave.plans.graph_sql import LOAD_SAVED_LINKS

# Co-mention edges between drugs that share a document, in both directions.
DRUG_NEIGHBOURS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS})
SELECT a.node_a_id AS drug_id, b.node_a_id AS neighbour_id, count(*) AS weight
FROM load_saved_links a JOIN load_saved_links b USING (node_b_id, type, mention_type)
WHERE mention_type <> 'journal' AND a.node_a_id <> b.node_a_id
GROUP BY ALL
"""

DRUG_TRIANGLES = f"""
WITH drug_neighbours AS MATERIALIZED ({DRUG_NEIGHBOURS}),
closed AS (
    SELECT a.drug_id, count(*) AS n FROM drug_neighbours a
    JOIN drug_neighbours b ON b.drug_id = a.drug_id AND a.neighbour_id < b.neighbour_id
    JOIN drug_neighbours c ON c.drug_id = a.neighbour_id AND c.neighbour_id = b.neighbour_id
    GROUP BY a.drug_id
), degrees AS (SELECT drug_id, count(*) AS n FROM drug_neighbours GROUP BY drug_id)
SELECT id AS drug_id, coalesce(degrees.n, 0) AS n_neighbours, coalesce(closed.n, 0) AS n_triangles,
    if(n_neighbours > 1, n_triangles / (n_neighbours * (n_neighbours - 1) / 2), 0) AS clustering
FROM saved_nodes LEFT JOIN degrees ON degrees.drug_id = id LEFT JOIN closed ON closed.drug_id = id
WHERE type = 4
"""

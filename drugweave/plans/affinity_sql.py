"""DuckDB SQL reference implementations of the `affinity` jobs, run against the landed tables."""

from drugweave.plans.graph_sql import LOAD_SAVED_LINKS
from drugweave.plans.mentions_sql import DOCUMENT_MENTIONS, JOURNAL_MENTIONS

DRUG_CO_MENTIONS = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
counted AS (SELECT *, count(*) OVER (PARTITION BY drug) AS own FROM document_mentions)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n_documents,
    count(*) FILTER (source = 'clinical_trial') AS n_trials,
    count(*) * (SELECT count(DISTINCT source || row_no) FROM document_mentions) / (a.own * b.own) AS lift
FROM counted a JOIN counted b USING (source, row_no) WHERE a.drug < b.drug
GROUP BY a.drug, b.drug, a.own, b.own
"""

FREQUENT_DRUG_SETS = f"""
WITH RECURSIVE document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
sets AS (
    SELECT source, row_no, [drug] AS drugs FROM document_mentions
    UNION ALL
    SELECT source, row_no, list_append(drugs, drug) FROM sets JOIN document_mentions USING (source, row_no)
    WHERE drug > drugs[-1] AND len(drugs) < 4
), total AS (SELECT count(DISTINCT source || row_no) FROM document_mentions)
SELECT drugs, len(drugs)::INT AS size, count(*) AS n_documents, count(*) / (FROM total) AS support
FROM sets WHERE len(drugs) > 1
GROUP BY drugs HAVING count(*) >= greatest(ceil((FROM total) / 10000), 5)
"""

RELATED_DRUGS_BY_JOURNAL = f"""
WITH journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS}),
counted AS (SELECT drug, journal, count(*) OVER (PARTITION BY drug) AS own FROM journal_mentions)
SELECT a.drug, b.drug AS related_drug,
    row_number() OVER (PARTITION BY a.drug ORDER BY count(*) DESC, b.drug)::INT AS place,
    count(*) AS n_shared, count(*) / (a.own + b.own - count(*)) AS jaccard
FROM counted a JOIN counted b USING (journal) WHERE a.drug <> b.drug
GROUP BY a.drug, b.drug, a.own, b.own
QUALIFY place <= 10
"""

INDIRECT_DRUG_PAIRS = f"""
WITH drug_co_mentions AS MATERIALIZED ({DRUG_CO_MENTIONS}),
together AS (
    SELECT drug_a AS drug, drug_b AS other, n_documents FROM drug_co_mentions
    UNION ALL SELECT drug_b, drug_a, n_documents FROM drug_co_mentions
), partners AS (FROM together WHERE n_documents >= 2)
SELECT a.drug, b.drug AS candidate,
    row_number() OVER (PARTITION BY a.drug ORDER BY count(*) DESC, b.drug)::INT AS place,
    count(*) AS n_common, min(a.other) AS via
FROM partners a JOIN partners b ON a.other = b.other AND a.drug <> b.drug
ANTI JOIN together t ON t.drug = a.drug AND t.other = b.drug
GROUP BY a.drug, b.drug HAVING count(*) >= 2
QUALIFY place <= 5
"""

SIMILAR_JOURNALS = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
covered AS (
    SELECT node_a_id AS drug, node_b_id AS journal, count(*) OVER (PARTITION BY node_b_id) AS size
    FROM load_saved_links WHERE mention_type = 'journal' QUALIFY size >= 5
)
SELECT a.journal AS journal_a_id, b.journal AS journal_b_id, count(*) AS n_shared,
    a.size + b.size - count(*) AS n_either, n_shared / n_either AS jaccard
FROM covered a JOIN covered b USING (drug) WHERE a.journal < b.journal
GROUP BY a.journal, b.journal, a.size, b.size HAVING 10 * n_shared >= 3 * n_either
"""

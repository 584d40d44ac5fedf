"""DuckDB reference SQL for the jobs in `reports`, defining their expected results over the landing tables."""

from drugweave.plans.cleaning_sql import CURATED_DOCUMENTS, CURATE_DRUGS
from drugweave.plans.graph_sql import LOAD_SAVED_LINKS
from drugweave.plans.mentions_sql import DOCUMENT_MENTIONS, JOURNAL_MENTIONS

DRUG_PROFILE = f"""
WITH journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS})
SELECT name AS drug, atccode, count(*) FILTER (source = 'publication') AS n_publications,
    count(*) FILTER (source = 'clinical_trial') AS n_trials, count(DISTINCT journal) AS n_journals,
    min(date) AS earliest_date, max(date) AS latest_date,
    (SELECT first(journal ORDER BY n_documents DESC, journal)
    FROM journal_mentions j WHERE j.drug = name) AS top_journal
FROM curate_drugs LEFT JOIN document_mentions m ON m.drug = name
GROUP BY name, atccode
"""

ATC_ROLLUP = rf"""
WITH curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
classes AS (
    SELECT name, level, CASE WHEN level = 0 THEN 'all'
        WHEN regexp_matches(code, '^[A-Za-z]\d\d[A-Za-z]{{2}}') THEN upper(left(code, [1, 3, 4, 5][level]))
        ELSE 'unknown' END AS class_code
    FROM (SELECT name, trim(atccode, ' ') AS code, unnest([0, 1, 2, 3, 4]) AS level FROM curate_drugs)
)
SELECT level, class_code, count(DISTINCT name) AS n_drugs, count(DISTINCT drug) AS n_mentioned_drugs,
    count(DISTINCT source || row_no) AS n_documents, count(DISTINCT journal) AS n_journals
FROM classes LEFT JOIN document_mentions ON drug = name
GROUP BY level, class_code
"""

JOURNAL_PROFILE = f"""
WITH journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS}),
curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
exclusive AS (SELECT drug FROM journal_mentions GROUP BY drug HAVING count(*) = 1)
SELECT d.journal, count(DISTINCT row_no) FILTER (source = 'publication') AS n_publications,
    count(DISTINCT row_no) FILTER (source = 'clinical_trial') AS n_trials,
    count(DISTINCT source || row_no) FILTER (drug NOTNULL) AS n_mentioning,
    n_mentioning / (n_publications + n_trials) AS mention_share, count(DISTINCT drug) AS n_drugs,
    count(DISTINCT drug) FILTER (drug IN (FROM exclusive)) AS n_exclusive_drugs
FROM curated_documents d LEFT JOIN document_mentions USING (source, row_no)
WHERE d.journal NOTNULL
GROUP BY d.journal
"""

TOP_DRUGS_PER_JOURNAL = f"""
WITH journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS})
SELECT journal, drug, row_number() OVER (PARTITION BY journal ORDER BY n_documents DESC, drug)::INT AS place,
    n_documents, n_documents / total AS share
FROM journal_mentions
JOIN (SELECT journal, count(DISTINCT source || row_no) AS total FROM document_mentions GROUP BY journal) USING (journal)
QUALIFY place <= 5
"""

YEARLY_JOURNAL_RANKING = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
years AS (
    SELECT DISTINCT year(date)::INT AS year, journal, drug,
        year(min(date) OVER (PARTITION BY journal, drug)) AS first_year
    FROM document_mentions WHERE journal NOTNULL AND date NOTNULL
), counts AS (
    SELECT year, journal, count(*) AS n_drugs, count(*) FILTER (year = first_year) AS n_new_drugs
    FROM years GROUP BY ALL
)
SELECT *, sum(n_new_drugs) OVER (PARTITION BY journal ORDER BY year)::BIGINT AS n_drugs_so_far,
    rank() OVER (PARTITION BY year ORDER BY n_drugs DESC) AS rank
FROM counts
"""

FIRST_REPORTING_JOURNALS = f"""
WITH journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS})
SELECT journal, count(*) AS n_drugs, count(*) FILTER (days = 0) AS n_first,
    avg(days) AS mean_lag_days, median(days) AS median_lag_days
FROM (
    SELECT journal, earliest_date - min(earliest_date) OVER (PARTITION BY drug) AS days
    FROM journal_mentions WHERE earliest_date NOTNULL
)
GROUP BY journal
"""

JOURNAL_COVERAGE_CHANGES = f"""
WITH load_saved_links AS MATERIALIZED ({LOAD_SAVED_LINKS}),
journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
earlier AS (
    SELECT DISTINCT a.name AS drug, b.name AS journal
    FROM load_saved_links JOIN saved_nodes a ON a.id = node_a_id JOIN saved_nodes b ON b.id = node_b_id
    WHERE mention_type = 'journal' AND b.name NOTNULL
)
SELECT journal, count(*) FILTER (e.drug = n.drug) AS n_kept, count(*) FILTER (e.drug ISNULL) AS n_taken_up,
    count(*) FILTER (n.drug ISNULL) AS n_dropped
FROM earlier e FULL JOIN journal_mentions n USING (drug, journal)
WHERE drug IN (SELECT name FROM curate_drugs) AND drug IN (SELECT name FROM saved_nodes WHERE type = 4)
GROUP BY journal
"""

DRUG_MONTHLY_TREND = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
months AS (
    SELECT drug, date_trunc('month', date)::DATE AS month, count(*) AS n
    FROM document_mentions WHERE date NOTNULL GROUP BY ALL
)
SELECT m.drug, m.month, m.n AS n_documents,
    sum(if(o.month = m.month - INTERVAL 1 MONTH, o.n, 0))::BIGINT AS n_previous_month,
    sum(if(o.month >= m.month - INTERVAL 12 MONTH AND o.month < m.month, o.n, 0))::BIGINT AS n_previous_year,
    sum(o.n)::BIGINT AS n_so_far, m.n >= 5 AND 4 * m.n > n_previous_year AS is_surge
FROM months m JOIN months o ON o.drug = m.drug AND o.month <= m.month
GROUP BY m.drug, m.month, m.n
"""

LATEST_TRIAL_BEFORE_PUBLICATION = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS})
SELECT p.drug, p.row_no AS publication_row_no, p.date AS publication_date,
    t.row_no AS trial_row_no, t.date AS trial_date, (p.date - t.date)::INT AS gap_days
FROM (FROM document_mentions WHERE source = 'publication') p
LEFT JOIN (FROM document_mentions WHERE source = 'clinical_trial') t ON t.drug = p.drug AND t.date <= p.date
QUALIFY row_number() OVER (PARTITION BY p.drug, p.row_no ORDER BY t.date DESC, t.row_no) = 1
"""

TRIAL_FOLLOW_UP_COUNTS = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS})
SELECT t.drug, t.row_no AS trial_row_no, t.date AS trial_date,
    count(*) FILTER (t.date - p.date BETWEEN 1 AND 365) AS n_before,
    count(*) FILTER (p.date - t.date BETWEEN 1 AND 365) AS n_after,
    count(DISTINCT p.journal) FILTER (p.date - t.date BETWEEN 1 AND 365) AS n_journals_after
FROM (FROM document_mentions WHERE source = 'clinical_trial' AND date NOTNULL) t
LEFT JOIN (FROM document_mentions WHERE source = 'publication') p ON p.drug = t.drug
GROUP BY t.drug, t.row_no, t.date
"""

"""DuckDB reference queries that compute the expected output of the streams in `jobs` from the landing tables."""

from drugweave.plans.cleaning_sql import CLEAN_TEXT_FIELDS, CURATE_DRUGS

# All candidate alert rows. The stream emits one alert per (drug, source, title), taken from any of the matching rows.
MENTIONING_ROWS = f"""
WITH clean_text_fields AS MATERIALIZED ({CLEAN_TEXT_FIELDS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS})
SELECT name AS drug, source, title, c.row_no FROM clean_text_fields c JOIN curate_drugs ON contains(title, name)
"""

TRIAL_PUBLICATION_PAIRS = f"""
WITH clean_text_fields AS MATERIALIZED ({CLEAN_TEXT_FIELDS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
pairs AS MATERIALIZED (
    SELECT t.row_no AS trial_row_no, p.row_no AS publication_row_no, t.title,
        epoch_us(rp.fetched_at) - epoch_us(rt.fetched_at) AS gap
    FROM clean_text_fields t JOIN clean_text_fields p ON p.title = t.title
    JOIN raw_trials rt ON rt.row_no = t.row_no JOIN raw_publications rp ON rp.row_no = p.row_no
    WHERE t.source = 'clinical_trial' AND p.source = 'publication'
)
SELECT trial_row_no, publication_row_no, title, (gap // 86400000000)::INT AS delay_days
FROM pairs SEMI JOIN curate_drugs ON contains(title, name)
WHERE gap BETWEEN 0 AND 365 * 86400000000
"""

WEEKLY_DRUG_COUNTS = f"""
WITH clean_text_fields AS MATERIALIZED ({CLEAN_TEXT_FIELDS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
weekly_titles AS MATERIALIZED (
    SELECT date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week_start, c.title, count(*) AS copies
    FROM clean_text_fields c JOIN raw_publications USING (row_no)
    WHERE source = 'publication' AND fetched_at NOTNULL
    GROUP BY ALL
)
SELECT week_start, name AS drug, sum(copies)::BIGINT AS n_rows, count(*) AS n_titles
FROM weekly_titles JOIN curate_drugs ON contains(title, name)
GROUP BY ALL
"""

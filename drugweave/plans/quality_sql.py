"""DuckDB reference queries over the landed tables that define the expected output of the jobs in `quality`."""

from drugweave.plans.cleaning_sql import (
    CLEANED_DRUG_LISTS,
    CLEANED_RECORDS,
    CLEAN_TEXT_FIELDS,
    CURATED_DOCUMENTS,
    DATE_CANDIDATES,
)

JOURNAL_NAME_VARIANTS = rf"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
journals AS (
    SELECT journal, count(*) AS n_documents, regexp_extract_all(replace(journal, '&', ' and '), '[\pL\pN]+') AS words
    FROM curated_documents WHERE journal NOTNULL GROUP BY journal
), spellings AS (
    SELECT *, if(words[1] = 'the', words[2:], words) AS spelling FROM journals
)
SELECT journal, n_documents, first_value(journal) OVER (variants ORDER BY n_documents DESC, journal) AS preferred,
    count(*) OVER variants AS n_variants
FROM spellings
WINDOW variants AS (PARTITION BY spelling, if(len(spelling) = 0, journal, ''))
"""

DROPPED_ROWS = f"""
WITH clean_text_fields AS MATERIALIZED ({CLEAN_TEXT_FIELDS}),
cleaned_drug_lists AS MATERIALIZED ({CLEANED_DRUG_LISTS})
SELECT source, row_no,
    CASE WHEN label ISNULL AND source = 'drug' THEN 'no_name'
        WHEN label ISNULL AND source = 'clinical_trial' THEN 'no_title' ELSE 'duplicate' END AS reason,
    CASE WHEN reason = 'duplicate' THEN first_row_no END AS kept_row_no
FROM (
    SELECT *, min(row_no) OVER (PARTITION BY source, label) AS first_row_no
    FROM (
        SELECT source, row_no, title AS label FROM clean_text_fields
        UNION ALL SELECT 'drug', row_no, name FROM cleaned_drug_lists WHERE edition = 'current'
    )
)
WHERE row_no > first_row_no OR reason <> 'duplicate'
"""

INGEST_QUALITY_REPORT = f"""
WITH cleaned_records AS MATERIALIZED ({CLEANED_RECORDS}),
date_readings AS MATERIALIZED ({DATE_CANDIDATES})
SELECT source_file, count(*) AS n_rows, count(*) - count(base_id) AS n_no_id, count(*) - count(title) AS n_no_title,
    count(*) - count(journal) AS n_no_journal, count(*) - count(date) AS n_no_date,
    count(*) FILTER (month_first <> day_first) AS n_ambiguous_dates,
    count(*) FILTER (row_no = first_row_no) AS n_kept,
    count(*) FILTER (row_no > first_in_file) AS n_repeats_in_file,
    count(*) FILTER (row_no = first_in_file AND row_no > first_row_no) AS n_repeats_elsewhere
FROM (
    SELECT c.*, month_first, day_first, source_file, min(c.row_no) OVER (PARTITION BY c.title) AS first_row_no,
        min(c.row_no) OVER (PARTITION BY c.title, source_file) AS first_in_file
    FROM cleaned_records c JOIN date_readings USING (source, row_no) JOIN raw_publications r ON r.row_no = c.row_no
    WHERE c.source = 'publication'
)
GROUP BY source_file
"""

MISREAD_DATES = f"""
WITH date_readings AS MATERIALIZED ({DATE_CANDIDATES})
SELECT source, row_no, raw_date, month_first AS date, day_first AS likely_date,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS fetched_on
FROM date_readings JOIN (
    SELECT 'publication' AS source, row_no, date AS raw_date, fetched_at FROM raw_publications
    UNION ALL SELECT 'clinical_trial', row_no, date, fetched_at FROM raw_trials
) USING (source, row_no)
WHERE month_first > fetched_on AND day_first <= fetched_on
"""

CONSOLIDATE_DUPLICATE_TITLES = f"""
WITH cleaned_records AS MATERIALIZED ({CLEANED_RECORDS})
SELECT source, title, min(row_no) AS first_row_no, count(*) AS n_rows,
    first(r.base_id ORDER BY row_no) FILTER (r.base_id NOTNULL) AS base_id,
    first(r.date ORDER BY row_no) FILTER (r.date NOTNULL) AS date,
    first(r.journal ORDER BY row_no) FILTER (r.journal NOTNULL) AS journal,
    count(DISTINCT r.base_id) AS n_ids, count(DISTINCT r.date) AS n_dates, count(DISTINCT r.journal) AS n_journals
FROM cleaned_records r WHERE title NOTNULL
GROUP BY source, title HAVING count(*) > 1
"""

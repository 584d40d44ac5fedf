"""Reference DuckDB SQL queries for the jobs in `cleaning`, run against the landed tables."""

# Placeholder strings that CSV exports use for missing values.
MISSING_MARKERS = """
SELECT unnest([
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
]) AS marker
"""

# Lookup from each non-missing raw text value in the document tables to its cleaned form.
CLEANED_TEXTS = rf"""
WITH missing_markers AS MATERIALIZED ({MISSING_MARKERS})
SELECT raw, CASE WHEN regexp_matches(mended, '[^\t-\r\x1c-\x1f\x85\pZ]') THEN mended END AS cleaned
FROM (
    SELECT raw, regexp_replace(
        regexp_replace(lower(raw), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
        '\\x[\pL\pN_]{{2}}', '', 'g') AS mended
    FROM (
        SELECT unnest([id, title, journal]) AS raw FROM raw_publications
        UNION SELECT unnest([id, scientific_title, journal]) FROM raw_trials
    )
    WHERE raw NOT IN (FROM missing_markers)
)
"""

CLEAN_TEXT_FIELDS = f"""
WITH cleaned_texts AS MATERIALIZED ({CLEANED_TEXTS})
SELECT r.source, r.row_no, if(r.source = 'publication', i.cleaned, i.raw) AS base_id,
    t.cleaned AS title, j.cleaned AS journal
FROM (
    SELECT 'publication' AS source, row_no, id, title, journal FROM raw_publications
    UNION ALL SELECT 'clinical_trial', row_no, id, scientific_title, journal FROM raw_trials
) r
LEFT JOIN cleaned_texts i ON i.raw = r.id
LEFT JOIN cleaned_texts t ON t.raw = r.title
LEFT JOIN cleaned_texts j ON j.raw = r.journal
"""

# Each raw date parsed with each of the four supported formats; null where parsing fails.
DATE_CANDIDATES = r"""
SELECT source, row_no,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')::DATE END AS iso,
    CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END AS month_first,
    CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y')::DATE END AS day_first,
    CASE WHEN regexp_full_match(text, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(text, '%d %B %Y')::DATE END AS named
FROM (
    SELECT source, row_no, CASE WHEN NOT contains(date, '0000') THEN trim(date, ' ') END AS text
    FROM (
        SELECT 'publication' AS source, row_no, date FROM raw_publications
        UNION ALL SELECT 'clinical_trial', row_no, date FROM raw_trials
    )
)
"""

PARSE_DOCUMENT_DATES = f"""
WITH date_readings AS MATERIALIZED ({DATE_CANDIDATES})
SELECT source, row_no,
    CASE WHEN iso NOTNULL THEN 'iso' WHEN month_first NOTNULL THEN 'month_first' WHEN day_first NOTNULL THEN 'day_first'
        WHEN named NOTNULL THEN 'named_month' ELSE 'none' END AS reading,
    coalesce(iso, month_first, day_first, named) AS date,
    date::VARCHAR || 'T00:00:00.000Z' AS iso_date
FROM date_readings
"""

CLEANED_RECORDS = f"""
WITH clean_text_fields AS MATERIALIZED ({CLEAN_TEXT_FIELDS}),
parse_document_dates AS MATERIALIZED ({PARSE_DOCUMENT_DATES})
SELECT source, row_no, base_id, title, date, journal
FROM clean_text_fields JOIN parse_document_dates USING (source, row_no)
"""

CURATE_PUBLICATIONS = f"""
WITH cleaned_records AS MATERIALIZED ({CLEANED_RECORDS})
SELECT row_no, base_id, title, date, journal FROM cleaned_records WHERE source = 'publication'
QUALIFY row_no = min(row_no) OVER (PARTITION BY title)
"""

# All cleaned rows of the current and next versions of the drug list.
CLEANED_DRUG_LISTS = rf"""
WITH missing_markers AS MATERIALIZED ({MISSING_MARKERS})
SELECT edition, row_no, CASE WHEN atccode NOT IN (FROM missing_markers) THEN atccode END AS atccode,
    CASE WHEN drug NOT IN (FROM missing_markers) THEN nullif(regexp_replace(
        regexp_replace(lower(drug), '\\x[\pL\pN_]{{2}}', '', 'g'),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') END AS name
FROM (SELECT 'current' AS edition, * FROM raw_drugs UNION ALL SELECT 'next', * FROM raw_drugs_next)
"""

CURATE_DRUGS = f"""
WITH cleaned_drug_lists AS MATERIALIZED ({CLEANED_DRUG_LISTS})
SELECT name, atccode, row_no, row_number() OVER (ORDER BY row_no) - 1 AS position
FROM (
    FROM cleaned_drug_lists WHERE edition = 'current' AND name NOTNULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY name)
)
"""

CURATE_TRIALS = f"""
WITH cleaned_records AS MATERIALIZED ({CLEANED_RECORDS})
SELECT row_no, base_id, title, date, journal FROM cleaned_records WHERE source = 'clinical_trial' AND title NOTNULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY title)
"""

CURATED_DOCUMENTS = f"""
WITH curate_publications AS MATERIALIZED ({CURATE_PUBLICATIONS}),
curate_trials AS MATERIALIZED ({CURATE_TRIALS})
SELECT 'publication' AS source, * FROM curate_publications UNION ALL SELECT 'clinical_trial', * FROM curate_trials
"""

JOURNAL_DIMENSION = f"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS})
SELECT journal AS name, row_number() OVER (ORDER BY journal) - 1 AS position
FROM (SELECT DISTINCT journal FROM curated_documents WHERE journal NOTNULL)
"""

DOCUMENTS_WITH_JOURNAL_ID = f"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
journal_dimension AS MATERIALIZED ({JOURNAL_DIMENSION})
SELECT source, row_no, base_id, title, date, position AS journal_id
FROM curated_documents LEFT JOIN journal_dimension ON name = journal
"""

"""DuckDB SQL reference queries for the jobs in `mentions`, run against the landing tables."""

from drugweave.plans.cleaning_sql import (
    CLEAN_TEXT_FIELDS,
    CURATED_DOCUMENTS,
    CURATE_DRUGS,
    JOURNAL_DIMENSION,
)
from drugweave.plans.quality_sql import JOURNAL_NAME_VARIANTS

DOCUMENT_MENTIONS = f"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS})
SELECT name AS drug, source, d.row_no, date, journal FROM curated_documents d JOIN curate_drugs ON contains(title, name)
"""

JOURNAL_MENTIONS = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS})
SELECT drug, journal, date, source AS first_source, row_no AS first_row_no, count(*) OVER pair AS n_documents,
    min(date) OVER pair AS earliest_date, max(date) OVER pair AS latest_date
FROM document_mentions WHERE journal NOTNULL
WINDOW pair AS (PARTITION BY drug, journal)
QUALIFY row_number() OVER (pair ORDER BY source <> 'publication', row_no) = 1
"""

JOURNALS_BY_BREADTH = f"""
WITH journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS})
SELECT journal, count(*) AS n_drugs, rank() OVER (ORDER BY count(*) DESC) AS rank FROM journal_mentions GROUP BY journal
"""

TOP_JOURNALS = f"""
WITH journals_by_breadth AS MATERIALIZED ({JOURNALS_BY_BREADTH})
SELECT journal, n_drugs FROM journals_by_breadth WHERE rank = 1
"""

JOURNAL_MENTIONS_LOST_TO_DEDUP = f"""
WITH journal_dimension AS MATERIALIZED ({JOURNAL_DIMENSION}),
clean_text_fields AS MATERIALIZED ({CLEAN_TEXT_FIELDS}),
curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
journal_mentions AS MATERIALIZED ({JOURNAL_MENTIONS})
SELECT drug, journal, count(*) AS n_rows, journal NOT IN (SELECT name FROM journal_dimension) AS journal_lost
FROM (
    SELECT name AS drug, journal
    FROM (FROM clean_text_fields ANTI JOIN curated_documents USING (source, row_no))
    JOIN curate_drugs ON contains(title, name) WHERE journal NOTNULL
) ANTI JOIN journal_mentions USING (drug, journal)
GROUP BY drug, journal
"""

MENTION_SPANS = rf"""
WITH RECURSIVE document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
places AS (
    SELECT drug, source, row_no, title, instr(title, drug) AS start
    FROM document_mentions JOIN curated_documents USING (source, row_no)
    UNION ALL
    SELECT drug, source, row_no, title, start + instr(substr(title, start + 1), drug)
    FROM places WHERE contains(substr(title, start + 1), drug)
), spans AS (
    SELECT *, start + length(drug) AS stop FROM places
)
SELECT drug, source, row_no, start::INT AS start,
    NOT regexp_matches(substr(' ' || title, start, 1) || substr(title, stop, 1), '[\pL\pN]') AS whole_word,
    EXISTS (
        FROM spans o
        WHERE o.source = s.source AND o.row_no = s.row_no AND o.drug <> s.drug
            AND o.start <= s.start AND o.stop >= s.stop
    ) AS inside_longer_name
FROM spans s
"""

STRICT_JOURNAL_RANKING = f"""
WITH mention_spans AS MATERIALIZED ({MENTION_SPANS}),
curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
journal_name_variants AS MATERIALIZED ({JOURNAL_NAME_VARIANTS})
SELECT *, rank() OVER (ORDER BY n_drugs DESC) AS rank
FROM (
    SELECT preferred AS journal, count(DISTINCT drug) FILTER (whole_word AND NOT inside_longer_name) AS n_drugs,
        count(DISTINCT drug) - n_drugs AS n_doubtful_drugs
    FROM mention_spans JOIN curated_documents USING (source, row_no) JOIN journal_name_variants USING (journal)
    GROUP BY preferred
)
"""

# DuckDB's levenshtein counts bytes, so it only prefilters candidates; the edit itself is verified by character.
MISSPELLED_DRUG_MENTIONS = rf"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
title_words AS (
    SELECT DISTINCT source, row_no, unnest(regexp_extract_all(title, '[\pL\pN]+')) AS word FROM curated_documents
), near AS (
    SELECT word, name AS drug
    FROM (SELECT word FROM title_words EXCEPT SELECT name FROM curate_drugs)
    JOIN curate_drugs ON left(word, 3) = left(name, 3) OR right(word, 3) = right(name, 3)
    WHERE length(name) >= 7 AND abs(length(word) - length(name)) <= 1 AND levenshtein(word, name) <= 4
), typos AS (
    SELECT DISTINCT word, drug FROM (SELECT *, unnest(range(length(drug) + 1)) AS i FROM near)
    WHERE left(word, i) = left(drug, i)
        AND (substr(word, i + 2) IN (substr(drug, i + 1), substr(drug, i + 2))
            OR substr(word, i + 1) = substr(drug, i + 2))
)
SELECT drug, source, row_no, word
FROM title_words JOIN typos USING (word) ANTI JOIN document_mentions USING (drug, source, row_no)
"""

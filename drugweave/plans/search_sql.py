"""DuckDB reference SQL for the jobs in `search`, defining their expected results over the landing tables."""

from drugweave.plans.cleaning_sql import (
    CURATED_DOCUMENTS,
    CURATE_DRUGS,
    CURATE_PUBLICATIONS,
)
from drugweave.plans.mentions_sql import DOCUMENT_MENTIONS

TITLE_WORD_INDEX = rf"""
WITH curated_documents AS MATERIALIZED ({CURATED_DOCUMENTS})
SELECT word, source, row_no, list(place::INT ORDER BY place) AS positions,
    count(*) OVER (PARTITION BY word) AS n_documents
FROM (
    SELECT source, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(title, '[\pL\pN]+') AS words FROM curated_documents)
)
GROUP BY word, source, row_no
"""

SEARCH_TITLES = f"""
WITH title_word_index AS MATERIALIZED ({TITLE_WORD_INDEX}),
terms AS (
    SELECT search, unnest(string_split(search, ' ')) AS word
    FROM (VALUES ('velquorin relapse children'), ('randomised trial orquenol'),
        ('sleep quality night workers')) s(search)
), lengths AS (
    SELECT source, row_no, sum(len(positions)) AS size,
        count(*) OVER () AS total, avg(sum(len(positions))) OVER () AS mean
    FROM title_word_index GROUP BY source, row_no
), scores AS (
    SELECT search, source, row_no, sum(
        ln(1 + (total - n_documents + 0.5) / (n_documents + 0.5))
        * 2.2 * len(positions) / (len(positions) + 1.2 * (0.25 + 0.75 * size::DOUBLE / mean))
    ) AS score
    FROM title_word_index JOIN terms USING (word) JOIN lengths USING (source, row_no) GROUP BY ALL
)
SELECT search,
    row_number() OVER (PARTITION BY search
        ORDER BY round(score, 6) DESC, source <> 'publication', row_no)::INT AS place,
    source, row_no, score
FROM scores QUALIFY place <= 20
"""

DRUG_CONTEXT_WORDS = f"""
WITH document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS}),
title_word_index AS MATERIALIZED ({TITLE_WORD_INDEX}),
curate_drugs AS MATERIALIZED ({CURATE_DRUGS})
SELECT drug, word,
    row_number() OVER (PARTITION BY drug ORDER BY count(*) / n_documents DESC, count(*) DESC, word)::INT AS place,
    count(*) AS n_together, count(*) / n_documents AS share
FROM document_mentions JOIN title_word_index USING (source, row_no)
WHERE NOT contains(word, drug) AND NOT contains(drug, word) AND word NOT IN (SELECT name FROM curate_drugs)
GROUP BY drug, word, n_documents HAVING count(*) >= 3
QUALIFY place <= 5
"""

MATCH_TRIALS_TO_PUBLICATIONS = f"""
WITH title_word_index AS MATERIALIZED ({TITLE_WORD_INDEX}),
sized AS (SELECT *, count(*) OVER (PARTITION BY source, row_no) AS size FROM title_word_index QUALIFY size >= 5)
SELECT t.row_no AS trial_row_no, p.row_no AS publication_row_no, count(*) / (t.size + p.size - count(*)) AS jaccard
FROM sized t JOIN sized p USING (word)
WHERE t.source = 'clinical_trial' AND p.source = 'publication'
    AND 5 * least(t.size, p.size) >= 4 * greatest(t.size, p.size)
GROUP BY t.row_no, p.row_no, t.size, p.size HAVING 5 * count(*) >= 4 * (t.size + p.size - count(*))
"""

TRIAL_REPORTING_RATES = f"""
WITH match_trials_to_publications AS MATERIALIZED ({MATCH_TRIALS_TO_PUBLICATIONS}),
curate_publications AS MATERIALIZED ({CURATE_PUBLICATIONS}),
document_mentions AS MATERIALIZED ({DOCUMENT_MENTIONS})
SELECT drug, count(*) AS n_trials, count(delay) AS n_reported, avg(delay) AS mean_days
FROM (
    SELECT drug, (
        SELECT min(p.date - m.date)
        FROM match_trials_to_publications JOIN curate_publications p ON p.row_no = publication_row_no
        WHERE trial_row_no = m.row_no AND p.date >= m.date
    ) AS delay
    FROM document_mentions m WHERE source = 'clinical_trial' AND date NOTNULL
)
GROUP BY drug
"""

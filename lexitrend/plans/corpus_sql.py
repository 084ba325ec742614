"""Reference SQL (DuckDB) for the article-feed and corpus queries. Views: articles, deliveries."""

from lexitrend.functions.text import MOJIBAKE_SEQUENCES
from lexitrend.plans.labelling_sql import CURRENT_CORPUS_CTE, _STOP

_SEQ = "|".join(MOJIBAKE_SEQUENCES)

_LATEST_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) AS rn
  FROM articles
),
latest AS (SELECT * FROM ranked WHERE rn = 1 AND content IS NOT NULL)
"""

STRIP_MOJIBAKE_SQL = f"""
SELECT article_id, ingested_at, regexp_replace(title, '{_SEQ}', '', 'g') AS title,
       regexp_replace(content, '{_SEQ}', '', 'g') AS content
FROM articles
"""

DROP_NULL_CONTENT_SQL = "SELECT * FROM articles WHERE content IS NOT NULL"

DEDUPE_ARTICLES_SQL = "SELECT DISTINCT * FROM articles"

VALIDATE_ARTICLES_SQL = """
SELECT article_id, ingested_at,
       list_filter([CASE WHEN content IS NULL THEN 'null_content' END,
                    CASE WHEN title IS NULL THEN 'null_title' END,
                    CASE WHEN published_at IS NULL THEN 'null_published' END],
                   lambda x: x IS NOT NULL) AS reasons,
       content IS NOT NULL AND title IS NOT NULL AND published_at IS NOT NULL AS valid
FROM articles
"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT article_id, section, published_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(published_at)) / 3600000000.0 AS delay_hours
FROM articles
WHERE published_at IS NOT NULL AND ingested_at - published_at > INTERVAL 48 HOUR
"""

SECTION_DAILY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT article_id, ingested_at, section, published_at FROM articles
           WHERE published_at IS NOT NULL)
SELECT section, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE ingested_at - published_at <= INTERVAL 48 HOUR) AS n_on_time,
       count(*) FILTER (WHERE ingested_at - published_at > INTERVAL 48 HOUR) AS n_late
FROM d GROUP BY ALL
"""

PREVIEW_ARTICLES_SQL = """
SELECT DISTINCT * FROM articles ORDER BY article_id, ingested_at LIMIT 5
"""

MOJIBAKE_REPORT_SQL = """
WITH s AS (SELECT unnest(['""" + "', '".join(MOJIBAKE_SEQUENCES) + """']) AS sequence)
SELECT s.sequence,
       count(a.article_id) FILTER (WHERE contains(a.title, s.sequence)) AS rows_title,
       count(a.article_id) FILTER (WHERE contains(a.content, s.sequence)) AS rows_content
FROM s CROSS JOIN articles a GROUP BY s.sequence
"""

TOKENIZE_ARTICLES_SQL = f"""
WITH {_LATEST_CTE}
SELECT article_id, regexp_extract_all(lower(content), '[A-Za-z0-9_]+') AS words FROM latest
"""

REMOVE_STOPWORDS_SQL = f"""
WITH {_LATEST_CTE}
SELECT article_id,
       list_filter(regexp_extract_all(lower(content), '[A-Za-z0-9_]+'),
                   lambda w: w NOT IN ({_STOP})) AS tokens
FROM latest
"""

ARTICLE_LENGTHS_SQL = f"""
WITH {_LATEST_CTE},
w AS (SELECT article_id, content, regexp_extract_all(lower(content), '[A-Za-z0-9_]+') AS words FROM latest)
SELECT article_id, length(content)::BIGINT AS n_chars, len(words)::BIGINT AS n_words,
       len(list_filter(words, lambda x: x NOT IN ({_STOP})))::BIGINT AS n_tokens
FROM w
"""

CORPUS_DOCUMENT_FREQUENCIES_SQL = f"""
WITH {CURRENT_CORPUS_CTE}
SELECT term AS token, count(DISTINCT article_id) AS df, count(*) AS cf FROM tok GROUP BY term
"""

TOP_TERMS_BY_DOCUMENT_FREQUENCY_SQL = f"""
WITH {CURRENT_CORPUS_CTE},
f AS (SELECT term AS token, count(DISTINCT article_id) AS df FROM tok WHERE length(term) >= 4 GROUP BY term)
SELECT (row_number() OVER (ORDER BY df DESC, token))::INTEGER AS rank, token, df
FROM f ORDER BY df DESC, token LIMIT 25
"""

RECONCILE_DELIVERIES_SQL = """
WITH d AS (SELECT article_id, ingested_at, min(file_id) AS file_id, count(*) AS n FROM deliveries GROUP BY ALL),
a AS (SELECT article_id, ingested_at, count(*) AS n FROM articles GROUP BY ALL)
SELECT file_id, article_id, ingested_at, coalesce(d.n, 0) AS announced, coalesce(a.n, 0) AS arrived,
       CASE WHEN a.n IS NULL THEN 'missing' WHEN d.n IS NULL THEN 'unannounced'
            WHEN a.n < d.n THEN 'short' ELSE 'surplus' END AS status
FROM d FULL JOIN a USING (article_id, ingested_at) WHERE coalesce(d.n, 0) != coalesce(a.n, 0)
"""

CORPUS_SQL = {
    "reconcile_deliveries": RECONCILE_DELIVERIES_SQL,
    "strip_mojibake": STRIP_MOJIBAKE_SQL,
    "drop_null_content": DROP_NULL_CONTENT_SQL,
    "dedupe_articles": DEDUPE_ARTICLES_SQL,
    "validate_articles": VALIDATE_ARTICLES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "section_daily_counts": SECTION_DAILY_COUNTS_SQL,
    "preview_articles": PREVIEW_ARTICLES_SQL,
    "mojibake_report": MOJIBAKE_REPORT_SQL,
    "tokenize_articles": TOKENIZE_ARTICLES_SQL,
    "remove_stopwords": REMOVE_STOPWORDS_SQL,
    "article_lengths": ARTICLE_LENGTHS_SQL,
    "corpus_document_frequencies": CORPUS_DOCUMENT_FREQUENCIES_SQL,
    "top_terms_by_document_frequency": TOP_TERMS_BY_DOCUMENT_FREQUENCY_SQL,
}

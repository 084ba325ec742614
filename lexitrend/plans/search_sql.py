"""Reference SQL (DuckDB) for finding articles; it scores and compares all pairs."""

from lexitrend.plans.labelling_sql import CURRENT_CORPUS_CTE, _SEQ, _STOP

SEARCH_ARTICLES_SQL = f"""
WITH {CURRENT_CORPUS_CTE},
stats AS (SELECT count(*) AS n, avg(len(tokens)) AS a FROM cur),
freq AS (SELECT article_id, term, count(*) AS c FROM tok GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM freq GROUP BY term),
asked AS (
  SELECT DISTINCT search_id, unnest(list_filter(regexp_extract_all(lower(regexp_replace(query, '{_SEQ}', '', 'g')),
                                    '[A-Za-z0-9_]+'), lambda w: w NOT IN ({_STOP}))) AS term
  FROM searches
),
scores AS (
  SELECT search_id, f.article_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * c / (c + 1.2 * (0.25 + 0.75 * len(tokens) / a))), 9) AS score
  FROM asked JOIN freq f USING (term) JOIN dfs USING (term) JOIN cur ON cur.article_id = f.article_id CROSS JOIN stats
  GROUP BY ALL
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY score DESC, article_id))::INTEGER AS rank, article_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

MATCH_HEADLINES_TO_ARTICLES_SQL = f"""
WITH q AS (
  SELECT DISTINCT quote_id, headline, quoted_at,
         array_to_string(regexp_extract_all(lower(regexp_replace(headline, '{_SEQ}', '', 'g')), '[a-z0-9_]+'), ' ') AS text
  FROM quoted_headlines
),
t AS (
  SELECT DISTINCT article_id, ingested_at,
         array_to_string(regexp_extract_all(lower(regexp_replace(title, '{_SEQ}', '', 'g')), '[a-z0-9_]+'), ' ') AS title
  FROM articles
),
pairs AS (
  SELECT quote_id, article_id, ingested_at, levenshtein(text, title)::INTEGER AS distance
  FROM q JOIN t ON ingested_at <= quoted_at AND text != '' AND title != '' AND levenshtein(text, title) * 10 <= length(text)
),
best AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY distance, ingested_at DESC, article_id) = 1
)
SELECT quote_id, headline, article_id, distance FROM q LEFT JOIN best USING (quote_id)
"""

SEARCH_SQL = {
}

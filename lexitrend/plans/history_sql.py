"""Reference SQL (DuckDB) for labels on past dates and for article counts with all subtotals."""

from lexitrend.plans.labelling_sql import CURRENT_CORPUS_CTE, STANDARD_LABELS_SQL, _STANDARD_SCORES


def _labels_on(day: str) -> str:
    known = STANDARD_LABELS_SQL.replace("FROM articles", f"FROM (SELECT * FROM articles WHERE ingested_at < TIMESTAMPTZ '{day} 00:00:00+00')")
    return f"SELECT DATE '{day}' AS as_of, article_id, topic_id, label, score FROM ({known})"


LABELS_AS_OF_SQL = " UNION ALL ".join(_labels_on(f"{year}-01-01") for year in range(2016, 2020))

TOPIC_TREND_CUBE_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES},
won AS (
  SELECT lower(regexp_replace(section, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS section,
         date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month, topic_id
  FROM cur LEFT JOIN best USING (article_id)
)
SELECT grouping(section) = 0, grouping(month) = 0, grouping(topic_id) = 0, section, month, topic_id, count(*) AS n
FROM won GROUP BY CUBE (section, month, topic_id)
"""

HISTORY_SQL = {"labels_as_of": LABELS_AS_OF_SQL, "topic_trend_cube": TOPIC_TREND_CUBE_SQL}

"""Reference SQL (DuckDB) for the headline trend queries. Views: labelled_headlines, topics."""

_TOPICS_CTE = """
topic AS (
  SELECT topic_id, (row_number() OVER (ORDER BY topic_id) - 1)::INTEGER AS topic_ord,
         array_to_string(from_json(terms, '["VARCHAR"]'), ',') AS label
  FROM topics
),
matched AS (
  SELECT t.topic_id, t.topic_ord, t.label, h.headline, h.pub_year
  FROM labelled_headlines h JOIN topic t ON regexp_replace(h.label, ',$', '') = t.label
),
years AS (SELECT unnest([2016, 2017]) AS pub_year)
"""

TOPIC_COUNTS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT t.topic_id, t.label, count(m.topic_id) AS n
FROM topic t LEFT JOIN matched m USING (topic_id) GROUP BY t.topic_id, t.label
"""

TOPIC_YEAR_COUNTS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT t.topic_id, y.pub_year, count(m.topic_id) AS n
FROM topic t CROSS JOIN years y
LEFT JOIN matched m ON m.topic_id = t.topic_id AND m.pub_year = y.pub_year
GROUP BY t.topic_id, y.pub_year
"""

TOPIC_YEAR_PIVOT_SQL = f"""
WITH {_TOPICS_CTE}
SELECT t.topic_id, t.label,
       count(m.topic_id) FILTER (WHERE m.pub_year = 2016) AS "2016",
       count(m.topic_id) FILTER (WHERE m.pub_year = 2017) AS "2017"
FROM topic t LEFT JOIN matched m USING (topic_id) GROUP BY t.topic_id, t.label
"""

TREND_SERIES_SQL = f"""
WITH {_TOPICS_CTE},
c AS (
  SELECT t.topic_id, t.topic_ord, y.pub_year, count(m.topic_id) AS n
  FROM topic t CROSS JOIN years y
  LEFT JOIN matched m ON m.topic_id = t.topic_id AND m.pub_year = y.pub_year
  GROUP BY ALL
)
SELECT topic_id, pub_year, n + 1 AS n_plus_one, n + 1 + topic_ord + 5.0 AS y FROM c
"""

TOPIC_TREND_REPORT_SQL = f"""
WITH {_TOPICS_CTE},
tot AS (SELECT t.topic_id, count(m.topic_id) AS total FROM topic t LEFT JOIN matched m USING (topic_id) GROUP BY 1),
c AS (
  SELECT t.topic_id, t.topic_ord, t.label, y.pub_year, count(m.topic_id) AS n
  FROM topic t CROSS JOIN years y
  LEFT JOIN matched m ON m.topic_id = t.topic_id AND m.pub_year = y.pub_year
  GROUP BY ALL
)
SELECT c.topic_id, c.label, tot.total, c.pub_year, c.n, c.n + 1 AS n_plus_one,
       c.n + 1 + c.topic_ord + 5.0 AS y
FROM c JOIN tot USING (topic_id)
"""

TOPIC_TREND_REPORT_COMPAT_SQL = """
WITH topic AS (
  SELECT topic_id, (row_number() OVER (ORDER BY topic_id) - 1)::INTEGER AS topic_ord,
         array_to_string(from_json(terms, '["VARCHAR"]'), ',') || ',' AS label
  FROM topics
),
matched AS (
  SELECT t.topic_id, h.pub_year FROM labelled_headlines h JOIN topic t ON h.label = t.label
),
years AS (SELECT unnest([2016, 2017]) AS pub_year),
tot AS (SELECT t.topic_id, count(m.topic_id) AS total FROM topic t LEFT JOIN matched m USING (topic_id) GROUP BY 1),
c AS (
  SELECT t.topic_id, t.topic_ord, t.label, y.pub_year, count(m.topic_id) AS n
  FROM topic t CROSS JOIN years y
  LEFT JOIN matched m ON m.topic_id = t.topic_id AND m.pub_year = y.pub_year
  GROUP BY ALL
)
SELECT c.topic_id, c.label, tot.total, c.pub_year, c.n, c.n + 1 AS n_plus_one,
       c.n + 1 + c.topic_ord + 5.0 AS y
FROM c JOIN tot USING (topic_id)
"""

TOPIC_LABEL_JOIN_SQL = f"""
WITH {_TOPICS_CTE}
SELECT topic_id, label, headline, pub_year FROM matched
UNION ALL
SELECT t.topic_id, t.label, NULL, NULL FROM topic t
WHERE t.topic_id NOT IN (SELECT topic_id FROM matched)
"""

UNMATCHED_TREND_LABELS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT h.label, count(*) AS n_rows FROM labelled_headlines h
WHERE h.label IS NULL OR regexp_replace(h.label, ',$', '') NOT IN (SELECT label FROM topic)
GROUP BY h.label
"""

HEADLINE_LABEL_CONFLICTS_SQL = """
SELECT headline, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels,
       count(*) AS n_rows
FROM labelled_headlines GROUP BY headline
HAVING count(DISTINCT label) >= 2
"""

YEAR_OVER_YEAR_TOPIC_CHANGE_SQL = f"""
WITH {_TOPICS_CTE},
c AS (
  SELECT t.topic_id,
         count(m.topic_id) FILTER (WHERE m.pub_year = 2016) AS n_from,
         count(m.topic_id) FILTER (WHERE m.pub_year = 2017) AS n_to
  FROM topic t LEFT JOIN matched m USING (topic_id) GROUP BY t.topic_id
)
SELECT topic_id, n_from, n_to, n_to - n_from AS change,
       CASE WHEN n_from > 0 THEN n_to / n_from END AS ratio
FROM c
"""

TOP_TOPICS_PER_YEAR_SQL = f"""
WITH {_TOPICS_CTE},
c AS (SELECT pub_year, topic_id, count(*) AS n FROM matched WHERE pub_year IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY pub_year ORDER BY n DESC) AS rank FROM c)
SELECT pub_year, topic_id, n, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""

HEADLINES_FOR_TOPIC_YEAR_SQL = """
WITH first_topic AS (
  SELECT array_to_string(from_json(terms, '["VARCHAR"]'), ',') AS label
  FROM topics ORDER BY topic_id LIMIT 1
)
SELECT h.headline, h.label, h.pub_year FROM labelled_headlines h, first_topic f
WHERE regexp_replace(h.label, ',$', '') = regexp_replace(f.label, ',$', '') AND h.pub_year = 2016
"""

def _meaning(label: str) -> str:
    """The set of a label's terms, as a sorted list."""
    part = r"lower(regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'))"
    return (f"list_sort(list_distinct(list_filter(list_transform(string_split({label}, ','), "
            f"lambda x: {part}), lambda y: y <> '')))")


REPAIR_HEADLINE_LABELS_SQL = f"""
WITH {_TOPICS_CTE},
meant AS (SELECT {_meaning("label")} AS terms, min(topic_id) AS topic_id FROM topic GROUP BY 1)
SELECT h.headline, coalesce(t.label || ',', h.label) AS label, h.pub_year, t.topic_id
FROM labelled_headlines h LEFT JOIN meant m ON m.terms = {_meaning("h.label")} AND len(m.terms) > 0
LEFT JOIN topic t ON t.topic_id = m.topic_id
"""

TRENDS_SQL = {
    "repair_headline_labels": REPAIR_HEADLINE_LABELS_SQL,
    "topic_counts": TOPIC_COUNTS_SQL,
    "topic_year_counts": TOPIC_YEAR_COUNTS_SQL,
    "topic_year_pivot": TOPIC_YEAR_PIVOT_SQL,
    "trend_series": TREND_SERIES_SQL,
    "topic_trend_report": TOPIC_TREND_REPORT_SQL,
    "topic_trend_report_compat": TOPIC_TREND_REPORT_COMPAT_SQL,
    "topic_label_join": TOPIC_LABEL_JOIN_SQL,
    "unmatched_trend_labels": UNMATCHED_TREND_LABELS_SQL,
    "headline_label_conflicts": HEADLINE_LABEL_CONFLICTS_SQL,
    "year_over_year_topic_change": YEAR_OVER_YEAR_TOPIC_CHANGE_SQL,
    "top_topics_per_year": TOP_TOPICS_PER_YEAR_SQL,
    "headlines_for_topic_year": HEADLINES_FOR_TOPIC_YEAR_SQL,
}

"""Reference SQL (DuckDB) for the topic-table queries. View: topics."""

TOPIC_ORDINALS_SQL = """
SELECT topic_id, (row_number() OVER (ORDER BY topic_id) - 1)::INTEGER AS topic_ord FROM topics
"""

TOPIC_LABELS_SQL = """
SELECT topic_id, array_to_string(from_json(terms, '["VARCHAR"]'), ',') AS label,
       array_to_string(from_json(terms, '["VARCHAR"]'), ',') || ',' AS label_compat
FROM topics
"""

VECTOR_ROUND_TRIP_SQL = """
SELECT topic_id, from_json(term_weights, '["DOUBLE"]') AS weights,
       len(from_json(term_weights, '["DOUBLE"]'))::INTEGER AS dim
FROM topics
"""

TOPICS_SQL = {
    "topic_ordinals": TOPIC_ORDINALS_SQL,
    "topic_labels": TOPIC_LABELS_SQL,
    "vector_round_trip": VECTOR_ROUND_TRIP_SQL,
}

LOAD_TOPIC_TABLE_SQL = """
WITH t AS (
  SELECT topic_id, from_json(terms, '["VARCHAR"]') AS terms,
         from_json(term_weights, '["DOUBLE"]') AS weights
  FROM topics
),
firsts AS (
  SELECT topic_id, list(term ORDER BY pos) AS distinct_terms FROM (
    SELECT topic_id, term, min(pos) AS pos FROM (
      SELECT topic_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM t)
    GROUP BY ALL)
  GROUP BY topic_id
)
SELECT t.topic_id, (row_number() OVER (ORDER BY t.topic_id) - 1)::INTEGER AS topic_ord,
       t.terms, t.weights, array_to_string(t.terms, ',') AS label, f.distinct_terms
FROM t JOIN firsts f USING (topic_id)
"""

TOPIC_TERM_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT topic_id, unnest(from_json(terms, '["VARCHAR"]')) AS term FROM topics),
sizes AS (SELECT topic_id, count(*) AS n FROM t GROUP BY topic_id),
pairs AS (
  SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, list_sort(list(a.term)) AS shared
  FROM t a JOIN t b ON a.term = b.term AND a.topic_id < b.topic_id GROUP BY ALL
)
SELECT p.topic_a, p.topic_b, p.shared, len(p.shared) = sa.n AND len(p.shared) = sb.n AS identical
FROM pairs p JOIN sizes sa ON sa.topic_id = p.topic_a JOIN sizes sb ON sb.topic_id = p.topic_b
"""

TOPICS_SQL.update({
    "load_topic_table": LOAD_TOPIC_TABLE_SQL,
    "topic_term_overlap": TOPIC_TERM_OVERLAP_SQL,
})

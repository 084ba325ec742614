"""Reference SQL (DuckDB) for the labelling queries, in the dense form.

Every article is crossed with every topic term, so these statements check the sparse
Spark plans independently. They read views named articles and topics.
"""

from lexitrend.functions.text import MOJIBAKE_SEQUENCES, STOP_WORDS_EN


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SEQ = "|".join(MOJIBAKE_SEQUENCES)
_STOP = ", ".join(_quote(w) for w in STOP_WORDS_EN)

# Current corpus: latest version per article, content not null; clean tokens as a list.
CURRENT_CORPUS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) AS rn
  FROM articles
),
cur AS (
  SELECT article_id, section, published_at,
         regexp_replace(title, '{_SEQ}', '', 'g') AS title,
         list_filter(regexp_extract_all(lower(regexp_replace(content, '{_SEQ}', '', 'g')),
                                        '[A-Za-z0-9_]+'),
                     lambda w: w NOT IN ({_STOP})) AS tokens
  FROM ranked WHERE rn = 1 AND content IS NOT NULL
),
topic AS (
  SELECT topic_id,
         (row_number() OVER (ORDER BY topic_id) - 1)::INTEGER AS topic_ord,
         from_json(terms, '["VARCHAR"]') AS term_list,
         array_to_string(from_json(terms, '["VARCHAR"]'), ',') AS label
  FROM topics
),
topic_terms AS (SELECT DISTINCT topic_id, topic_ord, unnest(term_list) AS term FROM topic),
vocab AS (SELECT DISTINCT term FROM topic_terms),
tok AS (SELECT article_id, unnest(tokens) AS term FROM cur),
cnt AS (SELECT article_id, term, count(*) AS c FROM tok JOIN vocab USING (term) GROUP BY ALL),
n AS (SELECT count(*)::DOUBLE AS n FROM cur)
"""

# Standard idf: whole-token document frequency, N = corpus size.
_STANDARD_SCORES = """
df AS (SELECT v.term, count(c.article_id) AS df FROM vocab v LEFT JOIN cnt c USING (term) GROUP BY v.term),
idf AS (SELECT term, df, ln((n.n + 1) / (df + 1)) AS idf FROM df, n),
grid AS (
  SELECT a.article_id, t.topic_id, t.topic_ord, t.term, i.idf, c.c,
         CASE WHEN c.c > 0 THEN 1 + ln(c.c) ELSE 0 END AS tf
  FROM cur a CROSS JOIN topic_terms t JOIN idf i USING (term)
  LEFT JOIN cnt c ON c.article_id = a.article_id AND c.term = t.term
),
scores AS (
  SELECT article_id, topic_id, topic_ord, max(c) AS any_hit,
         round(CASE WHEN sum(tf * idf * tf * idf) = 0 OR sum(idf * idf) = 0 THEN 0.0
                    ELSE sum(tf * idf * idf) / (sqrt(sum(tf * idf * tf * idf)) * sqrt(sum(idf * idf)))
               END, 9) AS score
  FROM grid GROUP BY ALL
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, topic_id) AS r
    FROM scores WHERE score > 0) WHERE r = 1
)
"""

COSINE_SCORES_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT article_id, topic_id, score FROM scores WHERE any_hit IS NOT NULL
"""

BEST_TOPIC_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT article_id, topic_id, score FROM best
"""

STANDARD_LABELS_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT a.article_id, a.title, b.topic_id, t.label, b.score
FROM cur a LEFT JOIN best b USING (article_id) LEFT JOIN topic t ON t.topic_id = b.topic_id
"""

WINNER_LABEL_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT a.article_id, t.label AS most_similar_topic
FROM cur a LEFT JOIN best b USING (article_id) LEFT JOIN topic t ON t.topic_id = b.topic_id
"""

TERM_COUNTS_SQL = f"WITH {CURRENT_CORPUS_CTE} SELECT article_id, term, c FROM cnt"

EXACT_TERM_MATCHES_SQL = f"WITH {CURRENT_CORPUS_CTE} SELECT article_id, term FROM tok JOIN vocab USING (term)"

SUBLINEAR_TF_SQL = f"WITH {CURRENT_CORPUS_CTE} SELECT article_id, term, 1 + ln(c) AS tf FROM cnt"

DOCUMENT_FREQUENCY_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT term, df, n.n::BIGINT AS n_docs FROM df, n
"""

SMOOTHED_IDF_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT term, df, idf FROM idf
"""

TFIDF_WEIGHTS_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES}
SELECT article_id, topic_id, term, tf * idf AS w FROM grid WHERE c IS NOT NULL
"""

NORMALIZED_DOC_VECTORS_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES},
norms AS (SELECT article_id, topic_id, sqrt(sum(tf * idf * tf * idf)) AS norm FROM grid GROUP BY ALL)
SELECT g.article_id, g.topic_id, g.term,
       CASE WHEN norm > 0 THEN tf * idf / norm ELSE 0.0 END AS unit_w
FROM grid g JOIN norms USING (article_id, topic_id) WHERE c IS NOT NULL
"""

NORMALIZED_TOPIC_VECTORS_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES},
tw AS (SELECT t.topic_id, t.term, i.idf FROM topic_terms t JOIN idf i USING (term)),
s AS (SELECT topic_id, sum(idf * idf) AS s FROM tw GROUP BY topic_id)
SELECT topic_id, term, CASE WHEN s > 0 THEN idf / sqrt(s) ELSE 0.0 END AS unit_idf
FROM tw JOIN s USING (topic_id)
"""

ARTICLE_TOPIC_PAIRS_SQL = f"""
WITH {CURRENT_CORPUS_CTE}
SELECT a.article_id, t.topic_id, t.topic_ord, t.label FROM cur a CROSS JOIN topic t
"""

# Legacy arithmetic: N fixed at 30, substring document frequency, absent tf = 1.
_COMPAT_SCORES = """
joined AS (SELECT article_id, array_to_string(tokens, ',') AS j FROM cur),
sub AS (SELECT DISTINCT a.article_id, v.term FROM joined a JOIN vocab v ON contains(a.j, v.term)),
df AS (SELECT v.term, count(s.article_id) AS df FROM vocab v LEFT JOIN sub s USING (term) GROUP BY v.term),
idf AS (SELECT term, df, ln((30.0 + 1) / (df + 1)) AS idf FROM df),
grid AS (
  SELECT a.article_id, t.topic_id, t.topic_ord, t.term, i.idf,
         CASE WHEN c.c > 0 THEN 1 + ln(c.c) ELSE 1 END AS tf
  FROM cur a CROSS JOIN topic_terms t JOIN idf i USING (term)
  LEFT JOIN cnt c ON c.article_id = a.article_id AND c.term = t.term
),
scores AS (
  SELECT a.article_id, tp.topic_id, tp.topic_ord,
         round(coalesce(CASE WHEN sum(tf * idf * tf * idf) = 0 OR sum(idf * idf) = 0 THEN 0.0
                    ELSE sum(tf * idf * idf) / (sqrt(sum(tf * idf * tf * idf)) * sqrt(sum(idf * idf)))
               END, 0.0), 9) AS score
  FROM cur a CROSS JOIN topic tp
  LEFT JOIN grid g ON g.article_id = a.article_id AND g.topic_id = tp.topic_id
  GROUP BY ALL
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, topic_ord) AS r
    FROM scores WHERE score > 0) WHERE r = 1
),
shifted AS (
  SELECT topic_ord,
         CASE WHEN topic_ord = 0 THEN label || ','
              WHEN topic_ord = (SELECT max(topic_ord) FROM topic) THEN 'none'
              ELSE lead(label || ',') OVER (ORDER BY topic_ord) END AS shifted_label
  FROM topic
),
winner AS (
  SELECT a.article_id, a.title, b.topic_ord,
         CASE WHEN b.topic_ord IS NULL THEN '' ELSE s.shifted_label END AS most_similar_topic
  FROM cur a LEFT JOIN best b USING (article_id) LEFT JOIN shifted s ON s.topic_ord = b.topic_ord
)
"""

COSINE_SCORES_COMPAT_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_COMPAT_SCORES}
SELECT article_id, topic_id, score FROM scores
"""

WINNER_LABEL_SHIFTED_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_COMPAT_SCORES}
SELECT article_id, topic_ord, most_similar_topic FROM winner
"""

COMPAT_LABELS_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_COMPAT_SCORES},
last_by_title AS (
  SELECT title, arg_max(most_similar_topic, article_id) AS v FROM winner
  WHERE title IS NOT NULL GROUP BY title
)
SELECT w.article_id, w.title,
       CASE WHEN w.title IS NULL THEN w.most_similar_topic ELSE l.v END AS most_similar_topic
FROM winner w LEFT JOIN last_by_title l USING (title)
"""

SUBSTRING_TERM_MATCHES_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_COMPAT_SCORES}
SELECT article_id, term FROM sub
"""

DOCUMENT_FREQUENCY_SUBSTRING_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_COMPAT_SCORES}
SELECT term, df FROM df
"""

TITLE_KEYED_UPDATE_SQL = f"""
WITH {CURRENT_CORPUS_CTE}, {_STANDARD_SCORES},
labels AS (
  SELECT a.article_id, a.title, b.topic_id, t.label
  FROM cur a LEFT JOIN best b USING (article_id) LEFT JOIN topic t ON t.topic_id = b.topic_id
),
last_by_title AS (
  SELECT title, arg_max(struct_pack(topic_id := topic_id, label := label), article_id) AS v
  FROM labels WHERE title IS NOT NULL GROUP BY title
)
SELECT l.article_id, l.title,
       CASE WHEN l.title IS NULL THEN l.topic_id ELSE x.v.topic_id END AS topic_id,
       CASE WHEN l.title IS NULL THEN l.label ELSE x.v.label END AS label
FROM labels l LEFT JOIN last_by_title x USING (title)
"""

ARTICLE_TOKENS_SQL = f"WITH {CURRENT_CORPUS_CTE} SELECT article_id, title, tokens FROM cur"

LABELLING_SQL = {
    "label_articles": STANDARD_LABELS_SQL,
    "cosine_scores": COSINE_SCORES_SQL,
    "best_topic": BEST_TOPIC_SQL,
    "winner_label": WINNER_LABEL_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "exact_term_matches": EXACT_TERM_MATCHES_SQL,
    "sublinear_tf": SUBLINEAR_TF_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "smoothed_idf": SMOOTHED_IDF_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
    "normalized_doc_vectors": NORMALIZED_DOC_VECTORS_SQL,
    "normalized_topic_vectors": NORMALIZED_TOPIC_VECTORS_SQL,
    "article_topic_pairs": ARTICLE_TOPIC_PAIRS_SQL,
    "cosine_scores_compat": COSINE_SCORES_COMPAT_SQL,
    "winner_label_shifted": WINNER_LABEL_SHIFTED_SQL,
    "label_articles_compat": COMPAT_LABELS_SQL,
    "substring_term_matches": SUBSTRING_TERM_MATCHES_SQL,
    "document_frequency_substring": DOCUMENT_FREQUENCY_SUBSTRING_SQL,
    "title_keyed_update": TITLE_KEYED_UPDATE_SQL,
    "article_tokens": ARTICLE_TOKENS_SQL,
}


# Standard labels with the labelled version's publication time, section and token count.
_LABELS_IN_CONTEXT = f"""
{CURRENT_CORPUS_CTE}, {_STANDARD_SCORES},
labels AS (
  SELECT a.article_id, a.title, b.topic_id, t.label, b.score, a.published_at, a.section,
         len(a.tokens) AS n_tokens
  FROM cur a LEFT JOIN best b USING (article_id) LEFT JOIN topic t ON t.topic_id = b.topic_id
)
"""

ATTACH_YEAR_SQL = f"""
WITH {_LABELS_IN_CONTEXT}
SELECT article_id, title, label, year(published_at AT TIME ZONE 'UTC')::INTEGER AS pub_year FROM labels
"""

MONTHLY_TOPIC_COUNTS_SQL = f"""
WITH {_LABELS_IN_CONTEXT}
SELECT topic_id, date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS n
FROM labels WHERE topic_id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
"""

TOPIC_SHARE_BY_SECTION_SQL = f"""
WITH {_LABELS_IN_CONTEXT},
c AS (SELECT lower(trim(section)) AS section, topic_id, count(*) AS n FROM labels
      WHERE topic_id IS NOT NULL GROUP BY ALL)
SELECT section, topic_id, n, n / sum(n) OVER (PARTITION BY section) AS share FROM c
"""

TOPIC_COVERAGE_SQL = f"""
WITH {_LABELS_IN_CONTEXT},
mentions AS (SELECT t.topic_id, count(DISTINCT c.article_id) AS n FROM cnt c
             JOIN topic_terms t USING (term) GROUP BY t.topic_id),
won AS (SELECT topic_id, count(*) AS n, avg(score) AS mean_score FROM labels
        WHERE topic_id IS NOT NULL GROUP BY topic_id)
SELECT t.topic_id, coalesce(m.n, 0) AS n_mentioning, coalesce(w.n, 0) AS n_won, w.mean_score
FROM topic t LEFT JOIN mentions m USING (topic_id) LEFT JOIN won w USING (topic_id)
"""

UNLABELLED_ARTICLES_SQL = f"""
WITH {_LABELS_IN_CONTEXT}
SELECT article_id, title, n_tokens FROM labels WHERE topic_id IS NULL
"""

TITLE_LABEL_CONFLICTS_SQL = f"""
WITH {_LABELS_IN_CONTEXT}
SELECT title, count(*) AS n_articles,
       count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS n_labels
FROM labels WHERE title IS NOT NULL GROUP BY title
HAVING count(*) >= 2
   AND count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) >= 2
"""

LABEL_AND_TREND_REPORT_SQL = f"""
WITH {_LABELS_IN_CONTEXT},
years AS (SELECT unnest([2016, 2017]) AS pub_year),
tot AS (SELECT t.topic_id, count(l.article_id) AS total FROM topic t
        LEFT JOIN labels l ON l.topic_id = t.topic_id GROUP BY t.topic_id),
c AS (
  SELECT t.topic_id, t.topic_ord, t.label, y.pub_year, count(l.article_id) AS n
  FROM topic t CROSS JOIN years y
  LEFT JOIN labels l ON l.topic_id = t.topic_id AND year(l.published_at AT TIME ZONE 'UTC') = y.pub_year
  GROUP BY ALL
)
SELECT c.topic_id, c.label, tot.total, c.pub_year, c.n, c.n + 1 AS n_plus_one,
       c.n + 1 + c.topic_ord + 5.0 AS y
FROM c JOIN tot USING (topic_id)
"""

WRITE_LABELS_CSV_SQL = f"""
WITH {_LABELS_IN_CONTEXT}
SELECT title, label FROM labels
"""

TOPIC_DRIFT_BY_MONTH_SQL = f"""
WITH {_LABELS_IN_CONTEXT},
won AS (SELECT topic_id, date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month FROM labels
        WHERE topic_id IS NOT NULL AND published_at IS NOT NULL),
months AS (SELECT month, count(*) AS total FROM won GROUP BY month)
SELECT t.topic_id, m.month, count(w.topic_id) AS n, count(w.topic_id) / m.total AS share
FROM months m CROSS JOIN topic t LEFT JOIN won w ON w.month = m.month AND w.topic_id = t.topic_id
GROUP BY t.topic_id, m.month, m.total
"""

LABEL_QUALITY_REPORT_SQL = f"""
WITH both_ways AS (
  SELECT s.topic_id AS standard, c.most_similar_topic AS legacy
  FROM ({STANDARD_LABELS_SQL}) s JOIN ({COMPAT_LABELS_SQL}) c USING (article_id)
),
topic AS (SELECT topic_id, array_to_string(from_json(terms, '["VARCHAR"]'), ',') AS label FROM topics),
n AS (
  SELECT t.topic_id, t.label, count(*) FILTER (WHERE standard = t.topic_id) AS n_standard,
         count(*) FILTER (WHERE legacy = t.label || ',') AS n_original,
         count(*) FILTER (WHERE standard = t.topic_id AND legacy = t.label || ',') AS n_agree
  FROM topic t CROSS JOIN both_ways GROUP BY ALL
)
SELECT *, CASE WHEN n_standard > 0 THEN n_agree / n_standard END AS agreement FROM n
"""

EMERGING_TERMS_SQL = f"""
WITH {CURRENT_CORPUS_CTE},
dated AS (SELECT article_id, date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month, tokens
          FROM cur WHERE published_at IS NOT NULL),
months AS (SELECT month, count(*) AS total FROM dated GROUP BY month),
held AS (SELECT month, term, count(*) AS n
         FROM (SELECT DISTINCT article_id, month, unnest(tokens) AS term FROM dated) GROUP BY ALL),
rises AS (
  SELECT m.month, h.term, h.n / m.total AS share,
         round(h.n / m.total - coalesce(e.n, 0) / p.total, 9) AS rise
  FROM held h JOIN months m USING (month) JOIN months p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
  LEFT JOIN held e ON e.month = p.month AND e.term = h.term
)
SELECT month, term, share, rise, (rank() OVER (PARTITION BY month ORDER BY rise DESC))::INTEGER AS rank,
       term IN (SELECT term FROM vocab) AS in_topics
FROM rises WHERE rise > 0 QUALIFY rank <= 20
"""

LABELLING_SQL.update({
    "topic_drift_by_month": TOPIC_DRIFT_BY_MONTH_SQL,
    "label_quality_report": LABEL_QUALITY_REPORT_SQL,
    "emerging_terms": EMERGING_TERMS_SQL,
    "attach_year": ATTACH_YEAR_SQL,
    "monthly_topic_counts": MONTHLY_TOPIC_COUNTS_SQL,
    "topic_share_by_section": TOPIC_SHARE_BY_SECTION_SQL,
    "topic_coverage": TOPIC_COVERAGE_SQL,
    "unlabelled_articles": UNLABELLED_ARTICLES_SQL,
    "title_label_conflicts": TITLE_LABEL_CONFLICTS_SQL,
    "label_and_trend_report": LABEL_AND_TREND_REPORT_SQL,
    "write_labels_csv": WRITE_LABELS_CSV_SQL,
})

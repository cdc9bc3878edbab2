"""DuckDB statements of the classifier inputs."""

from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL

FEATURE_TABLE_SQL = f"""
SELECT wikidata_id, release_year, nominations, wins, oscar_wins AS label FROM ({CLEAN_FILMS_SQL}) f
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
s AS (
  SELECT avg(nominations) AS mn, coalesce(nullif(stddev_pop(nominations), 0), 1) AS sn,
         avg(wins) AS mw, coalesce(nullif(stddev_pop(wins), 0), 1) AS sw
  FROM f WHERE release_year < 2016
)
SELECT wikidata_id, CASE WHEN release_year < 2016 THEN 'train' ELSE 'test' END AS split,
       (nominations - mn) / sn AS nominations_std, (wins - mw) / sw AS wins_std
FROM f, s WHERE release_year IS NOT NULL
"""

# Rows before and from 2016, each test row numbered so per-row predictions can be joined back.
_SPLIT = f"""
f AS ({FEATURE_TABLE_SQL}),
train AS (SELECT nominations, wins, label FROM f WHERE release_year < 2016),
test AS (SELECT wikidata_id, nominations, wins, label FROM f WHERE release_year >= 2016)"""

# Brute-force k-nearest neighbours: every distinct test position against every training row.
_KNN = f"""{_SPLIT},
pos AS (SELECT DISTINCT nominations AS qn, wins AS qw FROM test),
ranked AS (
  SELECT qn, qw, t.label,
         row_number() OVER (PARTITION BY qn, qw
                            ORDER BY pow(t.nominations - qn, 2) + pow(t.wins - qw, 2), t.label) AS rk
  FROM pos, train t
),
votes AS (SELECT qn, qw, label, count(*) AS v FROM ranked WHERE rk <= 40 GROUP BY qn, qw, label),
knn AS (SELECT qn, qw, arg_min(label, (-v, label)) AS prediction FROM votes GROUP BY qn, qw)"""

KNN_CLASSIFY_SQL = f"""
WITH {_KNN}
SELECT t.wikidata_id, t.nominations, t.wins, t.label AS truth, k.prediction
FROM test t LEFT JOIN knn k ON t.nominations = k.qn AND t.wins = k.qw
"""

MISCLASSIFIED_ROWS_SQL = f"SELECT * FROM ({KNN_CLASSIFY_SQL}) k WHERE prediction IS DISTINCT FROM truth"

# Gaussian naive Bayes: class priors, means and population variances plus 1e-9 times the largest variance.
_NB = f"""{_SPLIT},
cls AS (SELECT label, count(*) AS n, avg(nominations) AS mn, var_pop(nominations) AS vn,
               avg(wins) AS mw, var_pop(wins) AS vw FROM train GROUP BY label),
eps AS (SELECT 1e-9 * greatest(var_pop(nominations), var_pop(wins)) AS e, count(*) AS total FROM train),
tpos AS (SELECT DISTINCT nominations AS qn, wins AS qw FROM test),
scored AS (
  SELECT qn, qw, c.label,
         ln(c.n / eps.total) - 0.5 * ln(2 * pi() * (c.vn + eps.e)) - pow(qn - c.mn, 2) / (2 * (c.vn + eps.e))
         - 0.5 * ln(2 * pi() * (c.vw + eps.e)) - pow(qw - c.mw, 2) / (2 * (c.vw + eps.e)) AS s
  FROM tpos, cls c, eps
),
nb AS (SELECT qn, qw, arg_max(label, (s, -label)) AS prediction FROM scored GROUP BY qn, qw)"""

GAUSSIAN_NB_CLASSIFY_SQL = f"""
WITH {_NB}
SELECT t.wikidata_id, t.nominations, t.wins, t.label AS truth, b.prediction
FROM test t LEFT JOIN nb b ON t.nominations = b.qn AND t.wins = b.qw
"""

MODEL_ACCURACY_SQL = f"""
WITH k AS ({KNN_CLASSIFY_SQL}), b AS ({GAUSSIAN_NB_CLASSIFY_SQL}),
{_SPLIT.strip()},
maj AS (SELECT arg_min(label, (-n, label)) AS m FROM (SELECT label, count(*) AS n FROM train GROUP BY label) c),
scores AS (
  SELECT 'knn' AS model, count(*) AS n_test, count(*) FILTER (WHERE prediction = truth) AS n_correct FROM k
  UNION ALL SELECT 'naive_bayes', count(*), count(*) FILTER (WHERE prediction = truth) FROM b
  UNION ALL SELECT 'majority', count(*), count(*) FILTER (WHERE label = (SELECT m FROM maj)) FROM test
)
SELECT model, CAST(n_test AS BIGINT) AS n_test, CAST(n_correct AS BIGINT) AS n_correct,
       CASE WHEN n_test > 0 THEN n_correct / n_test END AS accuracy
FROM scores
"""

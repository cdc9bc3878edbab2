"""DuckDB statements of the statistics that need no distribution tail."""

from reelstats.operators.prepare_sql import CLEAN_FILMS_SQL

COHORT_MEANS_SQL = f"""
SELECT g.cohort, CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows, s.mean_audience_average, s.mean_critic_average
FROM (VALUES ('winner'), ('non_winner')) g(cohort)
LEFT JOIN (
  SELECT CASE WHEN oscar_wins > 0 THEN 'winner' ELSE 'non_winner' END AS cohort, count(*) AS n_rows,
         avg(CAST(audience_average AS DECIMAL(38,12))) AS mean_audience_average, avg(CAST(critic_average AS DECIMAL(38,12))) AS mean_critic_average
  FROM ({CLEAN_FILMS_SQL}) f WHERE oscar_wins >= 0 GROUP BY 1
) s ON g.cohort = s.cohort
"""


def _fit(name: str, x: str, y: str, where: str = "true") -> str:
    return f"""
SELECT '{name}' AS fit, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx({y}, {x}) <> 0 THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx({y}, {x}) <> 0
            THEN avg({y}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) * avg({x}) END AS intercept
FROM ({CLEAN_FILMS_SQL}) f WHERE {where}"""


OLS_FIT_SQL = "\nUNION ALL\n".join(
    [
        _fit("audience", "audience_average", "audience_percent"),
        _fit("critic", "critic_average", "critic_percent"),
        _fit("nominee_critic_on_audience", "audience_average", "critic_average", "oscar_nominations > 0"),
    ]
)

OLS_PREDICT_SQL = f"""
WITH f AS ({CLEAN_FILMS_SQL}), c AS ({OLS_FIT_SQL})
SELECT f.wikidata_id, 'audience' AS fit, f.audience_average AS x, f.audience_percent AS y,
       c.intercept + c.slope * f.audience_average AS fitted
FROM f, c WHERE c.fit = 'audience'
UNION ALL
SELECT f.wikidata_id, 'critic', f.critic_average, f.critic_percent, c.intercept + c.slope * f.critic_average
FROM f, c WHERE c.fit = 'critic'
"""


def with_t_tail(base_sql: str, keys: list[str]) -> str:
    """Add ``p_value``, the two-sided Student t tail of columns t and df, to each row of ``base_sql``.

    With s = sqrt(df) tan(theta), the tail beyond |t| is
    2 G((df+1)/2) / (G(df/2) sqrt(pi)) times the integral of cos(theta)^(df-1)
    from atan(|t|/sqrt(df)) to pi/2: a smooth integrand on a finite range,
    integrated by Simpson's rule with 2,000 intervals.
    """
    on = " AND ".join(f"b.{k} IS NOT DISTINCT FROM tail.{k}" for k in keys)
    keys_b = ", ".join(f"b.{k}" for k in keys)
    return f"""
WITH base AS ({base_sql}),
simpson AS (SELECT i, CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
            FROM range(0, 2001) r(i)),
tail AS (
  SELECT {keys_b},
         2.0 * exp(lgamma((b.df + 1) / 2) - lgamma(b.df / 2)) / sqrt(pi())
         * (pi() / 2 - atan(abs(b.t) / sqrt(b.df))) / 2000 / 3
         * sum(s.w * pow(cos(atan(abs(b.t) / sqrt(b.df)) + s.i * (pi() / 2 - atan(abs(b.t) / sqrt(b.df))) / 2000),
                         b.df - 1)) AS p_value
  FROM base b, simpson s WHERE b.t IS NOT NULL AND b.df >= 1
  GROUP BY {keys_b}, b.t, b.df
)
SELECT b.*, tail.p_value FROM base b LEFT JOIN tail ON {on}
"""


def regression_sql(facts_sql: str, keys: list[str], pairs=(("audience", "audience_average", "audience_percent"),
                                                          ("critic", "critic_average", "critic_percent"))) -> str:
    """Simple regressions per key and pair, with the null rules of the Spark version."""
    key_cols = "".join(f"{k}, " for k in keys)
    group = ", ".join([*keys, "pair"])
    long = "\nUNION ALL\n".join(
        f"SELECT {key_cols}'{p}' AS pair, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM ({facts_sql}) f"
        for p, x, y in pairs
    )
    base = f"""
SELECT {key_cols}pair, n, slope, intercept, r, stderr, slope / stderr AS t, CAST(n - 2 AS DOUBLE) AS df,
       ok, r_ok
FROM (
  SELECT *, n >= 3 AND sxx <> 0 AS ok, n >= 3 AND sxx <> 0 AND syy <> 0 AS r_ok,
         CASE WHEN n >= 3 AND sxx <> 0 THEN sxy / sxx END AS slope,
         CASE WHEN n >= 3 AND sxx <> 0 THEN my - sxy / sxx * mx END AS intercept,
         CASE WHEN n >= 3 AND sxx <> 0 AND syy <> 0
              THEN CASE WHEN 1 - pow(sxy / sqrt(sxx * syy), 2) <= 1e-10 THEN sign(sxy)
                        ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS r,
         CASE WHEN n >= 3 AND sxx <> 0 AND syy <> 0
              THEN CASE WHEN 1 - pow(sxy / sqrt(sxx * syy), 2) <= 1e-10 THEN 0.0
                        ELSE sqrt(greatest(0.0, 1 - pow(greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))), 2))
                                  * syy / sxx / (n - 2)) END
              WHEN n >= 3 AND sxx <> 0 THEN 0.0 END AS stderr
  FROM (SELECT {group}, CAST(regr_count(y, x) AS BIGINT) AS n, regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my,
               regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
        FROM ({long}) l GROUP BY {group}) s
) q"""
    tailed = with_t_tail(
        f"SELECT * REPLACE (CASE WHEN stderr = 0 THEN NULL ELSE slope / stderr END AS t) FROM ({base}) z",
        [*keys, "pair"],
    )
    return f"""
SELECT {key_cols}pair, CAST(n AS BIGINT) AS n, slope, intercept, r,
       CASE WHEN NOT r_ok THEN NULL WHEN stderr = 0 THEN 0.0 ELSE p_value END AS p_value, stderr
FROM ({tailed}) w"""


REGRESSION_SUMMARY_SQL = regression_sql(CLEAN_FILMS_SQL, [])

REGRESSION_BY_COHORT_SQL = f"""
WITH cells AS (SELECT * FROM (VALUES ('no_wins'), ('some_wins'), ('oscar_winners')) c(cohort),
                             (VALUES ('audience'), ('critic')) p(pair)),
fits AS ({regression_sql(
    f"SELECT 'no_wins' AS cohort, * FROM ({CLEAN_FILMS_SQL}) a WHERE wins = 0 "
    f"UNION ALL SELECT 'some_wins', * FROM ({CLEAN_FILMS_SQL}) b WHERE wins > 0 "
    f"UNION ALL SELECT 'oscar_winners', * FROM ({CLEAN_FILMS_SQL}) c WHERE wins > 0 AND oscar_wins > 0",
    ["cohort"])})
SELECT c.cohort, c.pair, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.slope, f.intercept, f.r, f.p_value, f.stderr
FROM cells c LEFT JOIN fits f ON c.cohort = f.cohort AND c.pair = f.pair
"""


def pooled_t_sql(samples_sql: str, key: str, names: tuple[str, str, str, str]) -> str:
    """Pooled two-sided t test per key from rows (key, sample 1 or 2, value)."""
    n_name, m1_name, m2_name = names[0], names[1], names[2]
    base = f"""
SELECT {key}, n1, n2, mean1, mean2, n_all,
       CASE WHEN df >= 1 AND n1 > 0 AND n2 > 0 AND s2 <> 0 THEN (mean1 - mean2) / sqrt(s2 * (1.0 / n1 + 1.0 / n2)) END AS t,
       df
FROM (
  SELECT *, (coalesce((n1 - 1) * v1, 0) + coalesce((n2 - 1) * v2, 0)) / nullif(df, 0) AS s2
  FROM (
    SELECT {key}, count(*) AS n_all, count(v) FILTER (WHERE g = 1) AS n1, count(v) FILTER (WHERE g = 2) AS n2,
           avg(CAST(v AS DECIMAL(38,12))) FILTER (WHERE g = 1) AS mean1,
           avg(CAST(v AS DECIMAL(38,12))) FILTER (WHERE g = 2) AS mean2,
           var_samp(v) FILTER (WHERE g = 1) AS v1, var_samp(v) FILTER (WHERE g = 2) AS v2,
           CAST(count(v) FILTER (WHERE g = 1) + count(v) FILTER (WHERE g = 2) - 2 AS DOUBLE) AS df
    FROM ({samples_sql}) s GROUP BY {key}
  ) a
) b"""
    return with_t_tail(base, [key])


_COHORT_T_SAMPLES = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, CASE WHEN oscar_wins > 0 THEN 1 ELSE 2 END AS g, {m} AS v "
    f"FROM ({CLEAN_FILMS_SQL}) f WHERE oscar_wins >= 0"
    for m in ("audience_average", "critic_average")
)

COHORT_T_TEST_SQL = f"""
SELECT metric, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, mean1, mean2, t, df, p_value
FROM ({pooled_t_sql(_COHORT_T_SAMPLES, "metric", ("n", "mean1", "mean2", ""))}) x
"""

_COLUMN_T_SAMPLES = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS pair, 1 AS g, CAST({a} AS DOUBLE) AS v FROM ({CLEAN_FILMS_SQL}) f "
    f"UNION ALL SELECT '{p}', 2, CAST({b} AS DOUBLE) FROM ({CLEAN_FILMS_SQL}) f"
    for p, a, b in (("audience", "audience_average", "audience_percent"), ("critic", "critic_average", "critic_percent"))
)

COLUMN_T_TEST_SQL = f"""
SELECT pair, CAST(n_all / 2 AS BIGINT) AS n, mean1 AS mean_average, mean2 AS mean_percent, t, df, p_value
FROM ({pooled_t_sql(_COLUMN_T_SAMPLES, "pair", ("n", "mean1", "mean2", ""))}) x
"""


def _normality_long() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS cohort, '{m}' AS metric, {m} AS v FROM ({CLEAN_FILMS_SQL}) f WHERE {pred}"
        for c, pred in (("winner", "oscar_wins > 0"), ("nominee", "oscar_nominations > 0"))
        for m in ("audience_average", "critic_average")
    )


NORMALITY_TEST_SQL = f"""
WITH long AS ({_normality_long()}),
mean AS (SELECT cohort, metric, avg(v) AS mu FROM long GROUP BY cohort, metric),
mom AS (
  SELECT l.cohort, l.metric, count(*) AS n, avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3, avg(pow(v - mu, 4)) AS m4
  FROM long l JOIN mean USING (cohort, metric) GROUP BY l.cohort, l.metric
),
g AS (SELECT *, CAST(n AS DOUBLE) AS nn,
             CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS g1, CASE WHEN m2 > 0 THEN m4 / pow(m2, 2) END AS b2 FROM mom),
s1 AS (SELECT *, g1 * sqrt((nn + 1) * (nn + 3) / (6.0 * (nn - 2))) AS y,
              3.0 * (nn * nn + 27 * nn - 70) * (nn + 1) * (nn + 3) / ((nn - 2) * (nn + 5) * (nn + 7) * (nn + 9)) AS beta2,
              (b2 - 3.0 * (nn - 1) / (nn + 1)) / sqrt(24.0 * nn * (nn - 2) * (nn - 3) / ((nn + 1) * (nn + 1) * (nn + 3) * (nn + 5))) AS x,
              6.0 * (nn * nn - 5 * nn + 2) / ((nn + 7) * (nn + 9)) * sqrt(6.0 * (nn + 3) * (nn + 5) / (nn * (nn - 2) * (nn - 3))) AS sb
       FROM g WHERE n >= 8 AND m2 > 0),
s2 AS (SELECT *, sqrt(2 * (beta2 - 1)) - 1 AS w2, 6.0 + 8.0 / sb * (2.0 / sb + sqrt(1 + 4.0 / (sb * sb))) AS a FROM s1),
s3 AS (SELECT *, 1 / sqrt(0.5 * ln(w2)) AS delta, sqrt(2.0 / (w2 - 1)) AS alpha,
              (1 - 2.0 / a) / (1 + x * sqrt(2 / (a - 4.0))) AS ratio FROM s2),
s4 AS (SELECT cohort, metric,
              pow(delta * ln(y / alpha + sqrt(pow(y / alpha, 2) + 1)), 2)
              + pow((1 - 2 / (9.0 * a) - sign(ratio) * pow(abs(ratio), 1.0 / 3)) / sqrt(2 / (9.0 * a)), 2) AS k2
       FROM s3),
cells AS (SELECT * FROM (VALUES ('winner'), ('nominee')) c(cohort), (VALUES ('audience_average'), ('critic_average')) m(metric))
SELECT c.cohort, c.metric, CAST(coalesce(g.n, 0) AS BIGINT) AS n, g.g1 AS skewness, g.b2 - 3 AS kurtosis,
       s4.k2, exp(-s4.k2 / 2) AS p_value
FROM cells c LEFT JOIN g ON c.cohort = g.cohort AND c.metric = g.metric
LEFT JOIN s4 ON c.cohort = s4.cohort AND c.metric = s4.metric
"""

OSCAR_RATING_TESTS_SQL = f"""
SELECT t.metric, t.mean1 AS mean_winner, t.mean2 AS mean_non_winner, t.t, t.p_value,
       w.p_value AS winner_normality_p, n.p_value AS nominee_normality_p
FROM ({COHORT_T_TEST_SQL}) t
LEFT JOIN ({NORMALITY_TEST_SQL}) w ON w.metric = t.metric AND w.cohort = 'winner'
LEFT JOIN ({NORMALITY_TEST_SQL}) n ON n.metric = t.metric AND n.cohort = 'nominee'
"""

"""Every query with a SQL statement of its result matches DuckDB on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows

from reelstats.functions import awards_sql as fa
from reelstats.operators import cohorts_sql as co
from reelstats.operators import crawl_sql as cr
from reelstats.operators import directors_sql as di
from reelstats.operators import distributions_sql as ds
from reelstats.operators import features_sql as fe
from reelstats.operators import prepare_sql as pr
from reelstats.operators import stats_sql as st
from reelstats.operators import summaries_sql as su
from reelstats.plans import analysis_sql as an
from reelstats.plans import jobs

CASES = [
    (jobs.movie_facts, pr.MOVIE_FACTS_SQL),
    (jobs.director_credits, di.DIRECTOR_CREDITS_SQL),
    (jobs.director_profile, di.DIRECTOR_PROFILE_SQL),
    (jobs.join_ratings, pr.JOIN_RATINGS_SQL),
    (jobs.join_awards, pr.JOIN_AWARDS_SQL),
    (jobs.join_director_metrics, di.DIRECTOR_PROFILE_SQL),
    (jobs.join_genre_labels, pr.JOIN_GENRE_LABELS_SQL),
    (jobs.project_columns, pr.PROJECT_COLUMNS_SQL),
    (jobs.rescale_ratings, pr.RESCALE_RATINGS_SQL),
    (jobs.drop_incomplete_rows, di.DROP_INCOMPLETE_ROWS_SQL),
    (jobs.filter_required_fields, pr.FILTER_REQUIRED_FIELDS_SQL),
    (jobs.filter_required_arrays, pr.FILTER_REQUIRED_ARRAYS_SQL),
    (jobs.filter_rating_ranges, pr.FILTER_RATING_RANGES_SQL),
    (jobs.filter_rejections, pr.FILTER_REJECTIONS_SQL),
    (jobs.split_by_year, co.SPLIT_BY_YEAR_SQL),
    (jobs.win_cohorts, co.WIN_COHORTS_SQL),
    (jobs.oscar_cohorts, co.OSCAR_COHORTS_SQL),
    (jobs.nominee_winner_cohorts, co.NOMINEE_WINNER_COHORTS_SQL),
    (jobs.general_award_cohorts, co.GENERAL_AWARD_COHORTS_SQL),
    (jobs.director_cohorts, di.DIRECTOR_COHORTS_SQL),
    (jobs.source_validation, cr.SOURCE_VALIDATION_SQL),
    (jobs.dedupe_ratings, cr.DEDUPE_RATINGS_SQL),
    (jobs.dedupe_awards, cr.DEDUPE_AWARDS_SQL),
    (jobs.release_year, fa.RELEASE_YEAR_SQL),
    (jobs.award_features, fa.AWARD_FEATURES_SQL),
    (jobs.oscar_wins, fa.OSCAR_WINS_SQL),
    (jobs.award_wins, fa.AWARD_WINS_SQL),
    (jobs.award_nominations, fa.AWARD_NOMINATIONS_SQL),
    (jobs.oscar_nominations, fa.OSCAR_NOMINATIONS_SQL),
    (jobs.award_wins_fallback, fa.AWARD_WINS_FALLBACK_SQL),
    (jobs.cohort_means, st.COHORT_MEANS_SQL),
    (jobs.ols_fit, st.OLS_FIT_SQL),
    (jobs.ols_predict, st.OLS_PREDICT_SQL),
    (jobs.box_summary, ds.BOX_SUMMARY_SQL),
    (jobs.cohort_histogram, ds.COHORT_HISTOGRAM_SQL),
    (jobs.cohort_scatter, ds.COHORT_SCATTER_SQL),
    (jobs.director_top_genre, di.DIRECTOR_TOP_GENRE_SQL),
    (jobs.director_critic_means, di.DIRECTOR_CRITIC_MEANS_SQL),
    (jobs.director_filmography, di.DIRECTOR_FILMOGRAPHY_SQL),
    (jobs.director_award_record, di.DIRECTOR_AWARD_RECORD_SQL),
    (jobs.genre_rating_summary, su.GENRE_RATING_SUMMARY_SQL),
    (jobs.cast_profile, su.CAST_PROFILE_SQL),
    (jobs.country_rating_summary, su.COUNTRY_RATING_SUMMARY_SQL),
    (jobs.release_year_summary, su.RELEASE_YEAR_SUMMARY_SQL),
    (jobs.feature_table, fe.FEATURE_TABLE_SQL),
    (jobs.standardize_features, fe.STANDARDIZE_FEATURES_SQL),
    (jobs.regression_summary, st.REGRESSION_SUMMARY_SQL),
    (jobs.regression_by_cohort, st.REGRESSION_BY_COHORT_SQL),
    (jobs.cohort_t_test, st.COHORT_T_TEST_SQL),
    (jobs.column_t_test, st.COLUMN_T_TEST_SQL),
    (jobs.normality_test, st.NORMALITY_TEST_SQL),
    (jobs.oscar_rating_tests, st.OSCAR_RATING_TESTS_SQL),
    (jobs.director_oscar_t_test, di.DIRECTOR_OSCAR_T_TEST_SQL),
    (jobs.genre_regression, su.GENRE_REGRESSION_SQL),
    (jobs.release_timestamp, fa.RELEASE_TIMESTAMP_SQL),
    (jobs.full_analysis_run, an.FULL_ANALYSIS_RUN_SQL),
    (jobs.knn_classify, fe.KNN_CLASSIFY_SQL),
    (jobs.misclassified_rows, fe.MISCLASSIFIED_ROWS_SQL),
    (jobs.gaussian_nb_classify, fe.GAUSSIAN_NB_CLASSIFY_SQL),
    (jobs.model_accuracy, fe.MODEL_ACCURACY_SQL),
    (jobs.director_genre_profile, di.DIRECTOR_GENRE_PROFILE_SQL),
    (jobs.film_master, cr.FILM_MASTER_SQL),
    (jobs.ratings_history, cr.RATINGS_HISTORY_SQL),
    (jobs.director_after_first_oscar, di.DIRECTOR_AFTER_FIRST_OSCAR_SQL),
    (jobs.award_cohort_scatter, ds.AWARD_COHORT_SCATTER_SQL),
    (jobs.export_tables_csv, an.EXPORTED_TABLES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    import os

    folder = os.path.join(data_root, folder_name)
    df = job(spark, folder)
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols
    assert diff(df.collect(), expected) == []

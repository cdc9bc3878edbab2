"""DataFrame operators of the analysis: cleaning, joins, profiles, cohorts,
statistics, distribution summaries and classifiers."""

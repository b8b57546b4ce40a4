"""DataFrame-to-DataFrame operators: cleaning, joins, features, reports,
preprocessing, models, what-if scoring and recommendations."""

"""DataFrame-to-DataFrame transforms: cleaning, hourly metrics, fact shaping,
marks, quality checks and reports."""

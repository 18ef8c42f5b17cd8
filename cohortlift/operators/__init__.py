"""DataFrame-to-DataFrame building blocks of the cohort and lifetime-value jobs."""

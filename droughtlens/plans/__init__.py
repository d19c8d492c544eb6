"""Named queries of the study, each a function of (spark, folder of input tables)."""

"""Table dependencies and the pipeline runs that build, reload and merge the tables."""

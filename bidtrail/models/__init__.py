"""Models and statistical estimates, all fitted on the cluster using every eligible row."""

"""Impact analysis of the blocking rule and alternative thresholds."""

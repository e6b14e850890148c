"""DataFrame -> DataFrame operators: extracts, features, labels, cohorts and evaluation."""

"""DataFrame operators: profiling, preparation, correlation, evaluation, scoring, run history, training."""

"""DataFrame -> DataFrame operators: lags, statistics and filters over every series at once."""

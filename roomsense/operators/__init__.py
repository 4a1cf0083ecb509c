"""DataFrame operators: cleaning, resampling, neighbour rows, outliers, profiles."""

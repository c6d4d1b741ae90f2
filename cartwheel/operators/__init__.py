"""DataFrame operators: features, reports, rankings, baskets, sampling, audits and sketches."""

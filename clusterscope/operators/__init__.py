"""DataFrame-to-DataFrame operators: statistics, trimming, clustering, reports."""

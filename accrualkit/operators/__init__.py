"""DataFrame-to-DataFrame building blocks of the payout method and its audits."""

"""Reports on customers, malls, brands, offers, ledgers and abuse, built on the same definitions as the features."""

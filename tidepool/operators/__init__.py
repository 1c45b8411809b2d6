"""DataFrame-to-DataFrame operators: decoding, topic audits, hit analytics, profiles."""

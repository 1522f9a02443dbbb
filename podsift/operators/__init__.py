"""DataFrame operators for any table of numeric features and a label."""

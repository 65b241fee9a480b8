"""DataFrame operators that Spark lacks as one built-in: global ranks, first row per key, audits."""

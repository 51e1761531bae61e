"""Column expressions: access-log tokens and fields, validity, time buckets, referrer domains,
byte counts, IPv4 numbers, and text tokens."""

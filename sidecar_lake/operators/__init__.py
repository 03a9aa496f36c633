"""DataFrame operators: decoding and encoding sidecars, clip search, roll-ups, audits and cross-checks."""

"""Column functions: object keys, ISO timestamps and the sidecar byte codec."""

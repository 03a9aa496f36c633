"""Writers of the catalog, the ledger and the published catalog table."""

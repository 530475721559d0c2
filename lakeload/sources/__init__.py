"""Sources: listing, footers, schema unification, scans and catalog bindings."""

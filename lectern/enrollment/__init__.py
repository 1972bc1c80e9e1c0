"""Course enrollment reports, built from CSV exports and the registry table."""

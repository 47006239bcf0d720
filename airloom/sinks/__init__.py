"""Writers for reports, line files and versioned tables."""

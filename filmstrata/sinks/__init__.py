"""Writers for catalog tables, partition rewrites and serving targets."""

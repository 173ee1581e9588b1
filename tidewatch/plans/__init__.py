"""Jobs: end-to-end plans over an archive folder or the catalog tables."""

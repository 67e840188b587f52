"""DataFrame operators: catalog, file checks, scans, joins, exposures, scoring."""

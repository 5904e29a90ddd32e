"""Jobs and reports: compositions of sources, operators and table writes."""

"""Jobs: tables in, result tables out, one per analysis."""

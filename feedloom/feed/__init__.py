"""Jobs that split raw feed lines into topics and tables, and recover data dropped by the split."""

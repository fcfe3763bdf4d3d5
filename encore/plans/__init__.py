"""Jobs: the warehouse load and the reports built on the log, catalogue and star tables."""

"""Sources: the landed log and catalogue tables, and raw JSON Lines feeds."""

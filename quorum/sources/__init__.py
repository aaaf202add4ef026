"""Sources: input tables, the page log and extraction of ballots and rosters."""

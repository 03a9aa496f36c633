"""Jobs: the sync and its relatives, and the search and report jobs over a tables folder."""

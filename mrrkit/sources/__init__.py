"""Raw-table reads and the stored-table writer."""

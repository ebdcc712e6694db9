"""Table maintenance jobs and the staged partition commit they share."""

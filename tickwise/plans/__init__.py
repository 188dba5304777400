"""Jobs over the price store: each takes a session and the folder holding
the store's tables and returns the job's result as a DataFrame."""

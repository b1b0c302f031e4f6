"""Reading and writing: extract folders, delimited files and the warehouse tables."""

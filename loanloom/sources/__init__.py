"""The warehouse tables and file formats that the jobs read."""

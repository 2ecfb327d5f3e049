"""What every layer needs from the session: the shared work folder, small files and tables, and threads."""

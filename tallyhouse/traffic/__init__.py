"""Jobs and reports over the app log."""

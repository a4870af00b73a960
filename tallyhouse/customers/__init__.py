"""User fact tables and reports that combine the app log with database changes."""

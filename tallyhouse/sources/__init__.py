"""Raw message sources and the parsers that turn their messages into CDC events and log records."""

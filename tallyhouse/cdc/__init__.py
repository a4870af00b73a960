"""Jobs that clean, replicate and audit the change data capture (CDC) stream."""

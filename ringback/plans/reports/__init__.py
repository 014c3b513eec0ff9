"""Standard repeat-call reports and the scheduled jobs that deliver them."""

"""DataFrame operators: encoding, ordering, sampling, windows, joins and metrics."""

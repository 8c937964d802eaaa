"""Detection of repeated login failures and login attacks."""

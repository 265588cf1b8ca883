"""Jobs that post, store and audit payments."""

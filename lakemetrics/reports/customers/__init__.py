"""Customer spend and review reports."""

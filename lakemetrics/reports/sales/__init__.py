"""Sales reports on revenue, products, returns and late-arriving purchase data."""

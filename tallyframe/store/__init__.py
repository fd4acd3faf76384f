"""Results persisted across runs: cached counts, running totals and the changes applied to them."""

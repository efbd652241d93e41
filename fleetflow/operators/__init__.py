"""Reusable relational building blocks: latest-per-key, as-of matching, id assignment,
interval matching, data-quality checks and role rules."""

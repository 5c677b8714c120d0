"""Reading and writing tables, raw CSV extracts, warehouse tables and model bundles."""

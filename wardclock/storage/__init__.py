"""Result storage: the shared work folder, full folder overwrites, and tables that support upserts."""

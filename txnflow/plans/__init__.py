"""Jobs: operators wired to stored tables, batch and incremental."""

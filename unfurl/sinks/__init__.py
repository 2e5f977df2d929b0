"""Writers: stored tables replaced atomically, upserts, capped CSV exports and the catalog walk."""

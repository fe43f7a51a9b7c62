"""Writers: staged table replacement, appends, copies and keyed upserts."""

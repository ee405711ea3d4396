"""Writers: versioned table snapshots, per-file upserts and spreadsheet-ready reports."""

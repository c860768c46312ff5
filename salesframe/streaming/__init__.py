"""The daily extract feed: stream intake, quarantine, upserts and running totals."""

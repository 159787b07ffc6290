"""End-to-end plans: searches, similar threads, index builds and refreshes."""

"""Multi-step jobs: the daily sync and its variants, and the listing seed."""

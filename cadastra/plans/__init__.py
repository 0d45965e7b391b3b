"""The jobs: cleaning, audits, silver publishing, price and housing reports, release reports, models."""

"""cadastra: Spark jobs that turn raw Paris housing open data into clean, audited silver tables and reports."""

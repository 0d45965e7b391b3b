"""Reading bronze tables and files, landing sources, and publishing versioned tables."""

"""DataFrame operators: cleaning steps, exact distributed order statistics, bounded row expansion."""

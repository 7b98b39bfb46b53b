"""Graph reports with arbitrary-depth traversal: the category tree, browsing flows and shared devices."""

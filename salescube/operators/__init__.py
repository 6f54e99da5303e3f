"""DataFrame-to-DataFrame operators of the sales report and its analyses."""

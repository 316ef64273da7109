"""DataFrame-to-DataFrame operators; each works on batch and, where it needs
no row order, on streaming DataFrames too."""

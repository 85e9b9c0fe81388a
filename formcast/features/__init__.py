"""DataFrame-to-DataFrame transformations for basketball data, with no I/O."""

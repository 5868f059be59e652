"""DataFrame-to-DataFrame transformations for recall data. Jobs handle publishing."""

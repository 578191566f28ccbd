"""DataFrame-to-DataFrame operators: records, links, patches and statistics."""

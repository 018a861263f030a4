"""DataFrame-to-DataFrame transformations over lines, records, files and readings."""

"""DataFrame-to-DataFrame operators: cleaning, matching, indices, quality, report, panels."""

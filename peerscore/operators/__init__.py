"""DataFrame-to-DataFrame operators of the similarity job and its reports."""

"""DataFrame operators: tokens, counts, stopword removal, rankings, profiles and sketches."""

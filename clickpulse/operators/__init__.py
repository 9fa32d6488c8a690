"""DataFrame-to-DataFrame building blocks: windowed counts, rankings, lateness and sketches."""

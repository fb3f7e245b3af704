"""DataFrame-to-DataFrame operators over ticks, topic records and processing metrics."""

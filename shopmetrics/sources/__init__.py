"""Feed readers, raw landing and sinks."""

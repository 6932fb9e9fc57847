"""Jobs: layers, training, scoring and the end-to-end run, each gated and logged."""

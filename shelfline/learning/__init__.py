"""Models trained on labelled product names, as a local alternative to a remote language model."""

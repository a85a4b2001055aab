"""Training-data operators: preparing a text corpus for language-model training."""

"""Jobs that turn raw text and conversations into training data for language models."""

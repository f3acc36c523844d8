"""Jobs that turn raw documents, pages and vectors into training data for language models."""

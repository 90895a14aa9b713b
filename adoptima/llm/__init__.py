"""Operators that turn raw documents, vectors and conversations into training data."""

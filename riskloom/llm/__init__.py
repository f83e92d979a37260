"""Operators that turn raw text, web pages, chats and vectors into training data for language models."""

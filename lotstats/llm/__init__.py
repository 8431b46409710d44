"""Preparing text, web pages, vectors and chats for training language models."""

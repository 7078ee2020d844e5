"""Tests for the training-data operators. All texts, pages and chats in them are synthetic."""

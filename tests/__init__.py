"""Test suite for pulseloom."""

"""Tests for the locusflow library."""

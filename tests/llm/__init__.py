"""Tests for the text operators. All texts, insults, URLs and chat turns are synthetic."""

"""Tests for the library. All rows they create are synthetic."""
